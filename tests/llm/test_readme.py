"""Test that the example in the package's README runs as written."""

import re
from pathlib import Path

import stayline.llm


def test_readme_example_runs(spark, small_dir, configure):
    text = (Path(stayline.llm.__file__).parent / "README.md").read_text(
        encoding="utf-8"
    )
    (example,) = re.findall(r"```python\n(.*?)```", text, re.DOTALL)
    # Opening the session sets its time zone. Setting it through the fixture restores it after the test.
    configure({"spark.sql.session.timeZone": "UTC"})
    namespace = {}
    exec(example.replace('"data/', f'"{small_dir}/'), namespace)

    *full_sequences, last_sequence = (
        namespace["sequences"].orderBy("sequence_id").collect()
    )
    assert {len(row.input_ids) for row in full_sequences} == {512}
    packed_doc_ids = {
        doc_id for row in (*full_sequences, last_sequence) for doc_id in row.doc_ids
    }
    assert packed_doc_ids == {
        row.doc_id for row in namespace["epoch"].filter("lossless").collect()
    }
