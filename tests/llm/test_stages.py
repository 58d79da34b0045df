import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import concat, lit, raise_error

from riskloom.llm.stages import run_stages
from tests.llm.corpus import make_documents


class TwoStagePipeline:
    """Test pipeline in which each stage appends its name to the text and records the call."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.calls = []
        self.deliver(1)

    def deliver(self, doc_id):
        make_documents(self.spark, [(doc_id, str(doc_id))]).write.parquet(
            f"{self.folder}/documents.parquet", mode="append"
        )

    def run(self, stage_names="ab", failing=None):
        def make_stage(name):
            def stage(spark, docs, data_dir):
                self.calls.append(name)
                suffix = raise_error(lit("stopped")) if name == failing else lit(name)
                return docs.withColumn("text", concat("text", suffix))

            return name, stage

        result_df = run_stages(
            self.spark,
            [*map(make_stage, stage_names)],
            self.folder,
            ["documents"],
            f"{self.folder}/out",
        )
        return sorted(row.text for row in result_df.collect())


@pytest.fixture
def job(spark, tmp_path):
    return TwoStagePipeline(spark, str(tmp_path))


def test_rerun_resumes_after_last_completed_stage(job):
    with pytest.raises(PySparkException, match="stopped"):
        job.run(failing="b")
    assert job.run() == job.run() == ["1ab"] and job.calls == ["a", "b", "b"]


def test_changed_inputs_or_stages_invalidate_checkpoints(job):
    assert job.run() == ["1ab"]
    job.deliver(2)
    assert job.run() == ["1ab", "2ab"] and job.run("b") == ["1b", "2b"]
