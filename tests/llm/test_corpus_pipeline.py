"""The corpus pipeline and each of its stages on small made-up tables with odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tripline.llm import bpe
from tripline.llm.shared import read

COPY_OF, LEAK, JUNK = 3, 30, range(31, 36)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up prose with NULL and empty texts, copies, a benchmark passage, junk and column names that stages use."""
    draw = random.Random(12)
    words = ["the", "of", "and", "river", "stone", "carry", "morning", "letter", "quiet", "garden", "number", "travel", "window", "yellow", "simple"]
    prose = lambda n: ". ".join(" ".join(draw.choice(words) for _ in range(draw.randint(6, 12))).capitalize() for _ in range(n)) + "."
    item = "a farmer walks to the old market and sells his apples to every neighbour before the evening bell rings twice"
    texts = [prose(draw.randint(6, 15)) for _ in range(30)]
    texts[20:23] = [texts[COPY_OF]] * 3
    texts += [f"{prose(5)} {item} {prose(5)}", *("$ # | " * 60 for _ in JUNK), None, "", "one"]
    at = str(tmp_path_factory.mktemp("corpus"))
    save = lambda name, rows, ddl: spark.createDataFrame(rows, ddl).write.parquet(f"{at}/{name}.parquet")
    save("documents", [(i, t, "en", "web", 1, None) for i, t in enumerate(texts)],
         "doc_id bigint, text string, lang string, source string, out int, fingerprint string")
    save("labels", [(i, int(i not in JUNK), 0) for i in range(len(texts))], "doc_id bigint, quality int, toxic int")
    save("benchmark", [(7, item), (8, None), (9, "")], "item_id bigint, text string")
    return at


def test_all_stages_take_effect(spark, folder):
    docs = {r.doc_id: r.text for r in read(spark, folder, "documents").collect()}
    out = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(out) == set(range(30)) - {20, 21, 22}
    codec = bpe.Codec(bpe.read_vocabulary())
    assert all(ids == codec.encode([docs[i]])[0] for i, ids in out.items())


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_an_empty_table(spark, folder, name, stage):
    none = read(spark, folder, "documents").limit(0)
    out = stage(spark, none, folder)
    assert out.count() == 0 and (name == "encoding" or out.columns == none.columns)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:4])
def test_filtering_stages_keep_rows_whole_and_repeated_rows(spark, folder, name, stage):
    docs = read(spark, folder, "documents").where(F.col("doc_id").isin(0, 1, 2))
    twice = docs.unionByName(docs)
    assert stage(spark, twice, folder).exceptAll(twice).isEmpty() and stage(spark, docs, folder).count() == 3
