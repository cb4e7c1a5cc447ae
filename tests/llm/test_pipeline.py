import importlib.util
import os
import pathlib

from deliverlake.llm.frames import table

_FILE = pathlib.Path(__file__).parents[2] / "corpus_pipeline.py"


def test_stages_keep_clean_documents_and_columns(spark):
    spec = importlib.util.spec_from_file_location("corpus_pipeline", _FILE)
    pipeline = importlib.util.module_from_spec(spec)
    spec.loader.exec_module(pipeline)
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = table(spark, root, "documents")
    docs, counts = documents, [documents.count()]
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.dtypes == documents.dtypes
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]
    assert pipeline.run(spark, root).count() == counts[-1]
