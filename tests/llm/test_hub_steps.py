"""The near-duplicate join goes on with hubs only while they find links."""

from paisaline.llm import jaccard_join


def test_hubs_that_find_no_link_are_not_tried_again(spark, monkeypatch):
    # Made-up texts: each shares a passage of twenty words with the next one, which is too little for a link.
    passages = [" ".join(f"w{at}x{word}" for word in range(20)) for at in range(13)]
    texts = [f"{one} {other}" for one, other in zip(passages, passages[1:])]
    texts.append(texts[0] + " end")
    steps, pairs = [], jaccard_join._pairs
    monkeypatch.setattr(jaccard_join, "_pairs", lambda rows, hubs, *rest: (steps.append(hubs), pairs(rows, hubs, *rest))[1])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {row.id: row.component_id for row in jaccard_join.near_duplicates(docs).collect()}
    assert found == {at: at for at in range(12)} | {12: 0}
    assert steps[-1] is None
    assert len(steps) < len(jaccard_join.HUBS) + 1
