"""Training, inference, evaluation and explainability for demand models."""
