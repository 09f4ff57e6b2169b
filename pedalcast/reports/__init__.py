"""Read-only analyses of demand, predictions and data quality."""
