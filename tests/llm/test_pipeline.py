"""The corpus pipeline from documents to token files, on documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from stationflow.llm.storage import stored

WORDS = "alder birch cedar dogwood elm fir ginkgo hazel ivy juniper kapok larch maple nutmeg oak pine quince rowan spruce teak".split()


def made_up(draw: random.Random, words: int) -> str:
    return " ".join(draw.choice(WORDS) + str(draw.randrange(400)) for _ in range(words))


def test_each_stage_keeps_what_it_should(spark, workdir):
    draw = random.Random(8)
    item = made_up(draw, 20)
    good = {n: made_up(draw, 80) for n in range(0, 400, 2)}
    bad = {n: " ".join(w + "!!" for w in made_up(draw, 80).upper().split()) for n in range(1, 400, 2)}
    copies = {500 + n: good[0] for n in range(6)}
    leaked = {600: f"{made_up(draw, 60)} {item} {made_up(draw, 60)}"}
    odd = [(700, None), (701, ""), (702, " "), (None, made_up(draw, 80)), (2, good[2])]
    texts = [*good.items(), *bad.items(), *copies.items(), *leaked.items(), *odd]
    rows = [(n, t, "en", None if i % 5 == 0 else f"s{i % 2}", len(t or ""), i) for i, (n, t) in enumerate(texts)]
    docs = "doc_id bigint, text string, lang string, source string, n_chars bigint, position bigint"
    spark.createDataFrame(rows, docs).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(n, int(n in good)) for n in [*good, *bad]] + [(3, None)], "doc_id bigint, quality int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id bigint, text string").write.parquet(f"{workdir}/benchmark.parquet")

    kept, current = [], spark.read.parquet(f"{workdir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = current.columns
        current = stored(stage(spark, current, workdir), name.replace(" ", "-"))
        assert current.columns == columns
        kept.append({r.doc_id for r in current.select("doc_id").collect()})
    judged, single, clean, mixed = kept
    assert not judged & set(bad) and judged >= {*good, *copies, *leaked}
    assert len(single & {0, *copies}) == 1 and single >= {*good, *leaked} - {0}
    assert single - clean == {600}
    assert mixed <= clean and not mixed & {None, 700, 701, 702}

    written = corpus_pipeline.STAGES[-1][1](spark, current, workdir).orderBy("start").collect()
    in_order = [r.doc_id for r in current.selectExpr("doc_id", "_metadata.file_name as file", "_metadata.row_index as row").orderBy("file", "row").collect()]
    assert [r.doc_id for r in written] == in_order
    assert [r.start for r in written[1:]] == [r.start + r.n_tokens for r in written[:-1]]
