"""The operators run on workers that have only third-party packages, not this library."""

import os
import subprocess
import sys
from pathlib import Path

import wikiroster

#: Runs in a folder without the library, which only the starting process can import.
JOB = """
import os, sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
from wikiroster.llm import fill_in_middle, html_text, language_model, line_repeats, negatives, packing, toxicity

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
tables = {tables!r}
for job in (language_model.document_scores, toxicity.document_toxicity, html_text.page_texts, packing.packed_documents,
            fill_in_middle.filled_documents, negatives.hard_negatives, line_repeats.repeated_lines):
    assert job(spark, tables).count() > 0, job
"""


def test_workers_need_no_installed_library(data_root, tmp_path):
    job = JOB.format(root=str(Path(wikiroster.__file__).parent.parent), tables=os.path.join(data_root, "sf0.001"))
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    ran = subprocess.run([sys.executable, "-c", job], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert ran.returncode == 0, ran.stderr[-3000:]
