import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.builders import (
    generate_prose,
    make_documents_table,
    generate_words,
    write_tables,
)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean = {n: generate_prose(120, n) for n in range(10, 70)}
    low_quality = {
        n: " ".join(f"{word.upper()}!!###" for word in generate_words(60, n))
        for n in range(8)
    }
    unique_text = generate_prose(100, "own")
    duplicates = {
        70: clean[10].replace(" ", "\n"),
        71: clean[11] + " More.",
        72: f"{clean[12]} {unique_text}",
    }
    texts = {**low_quality, **clean, **duplicates, 73: None}
    n_chars = pa.array([len(text or "") for text in texts.values()])
    documents = make_documents_table(texts).append_column("n_chars", n_chars)

    data_dir = write_tables(tmp_path / "data", documents=documents)
    packed_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    stage_outputs = [
        pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for output, remaining_duplicate_ids in zip(
        stage_outputs, ([70, 71, 72], [71, 72], [72], [72]), strict=True
    ):
        assert output.column_names == documents.column_names
        assert output.schema.types == documents.schema.types
        assert sorted(output["doc_id"].to_pylist()) == [
            *clean,
            *remaining_duplicate_ids,
        ]
    final_docs = {
        row["doc_id"]: (row["text"], row["n_chars"])
        for row in stage_outputs[-1].to_pylist()
    }
    assert final_docs == {
        n: (text, len(text)) for n, text in {**clean, 72: unique_text}.items()
    }
    assert sorted(row.doc_id for row in packed_df.collect()) == [*clean, 72]
