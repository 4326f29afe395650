import numpy as np

import corpus_pipeline


def test_stages_drop_copies_and_hide_secrets(spark, tokenizer_path, library, scratch):
    story = " ".join(f"the river {i} runs" for i in range(60))
    rows = [  # the credential is made up
        (1, story, "en", "web", len(story)), (2, story, None, "web", None), (3, story + " home", "en", None, 1), (4, "12 34", "en", "web", 5), (None, None, None, None, None),
        (5, "das haus und der fluss", "de", "web", 22), (6, "the house has password=hunter2222 on it", None, "web", 39), (6, "the house has password=hunter2222 on it", None, "web", 39),
        (None, "water without an id", "en", "web", 19),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = sorted((r.doc_id or 0 for r in docs.collect()))
    assert kept == {"language": [0, 1, 2, 3, 5, 6, 6], "exact copies": [0, 1, 3, 5, 6], "near copies": [0, 1, 5, 6], "secrets": [0, 1, 5, 6]}
    texts = {r.doc_id: (r.text, r.lang, r.n_chars) for r in docs.collect()}
    assert texts[6][0::2] == ("the house has [secret] on it", 28) and texts[6][1] in ("de", "en")  # the label was missing
    assert texts[1] == (story, "en", len(story))
    packed = {}
    for r in sorted(corpus_pipeline.run(spark, scratch).collect(), key=lambda r: r.start):
        packed[r.doc_id] = packed.get(r.doc_id, []) + np.frombuffer(r.tokens, "<u4").tolist()
    assert packed == {i: library.encode(t, add_special_tokens=False).ids + [1] for i, (t, _, _) in texts.items()}


def test_documents_without_any_label_stay(spark, scratch):
    rows = [(1, "the river runs", None), (2, "12 34", None), (3, None, None), (4, "вода", None), (5, "", None)]
    kept = corpus_pipeline.identify_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), scratch)
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(1, None), (4, None)]


def test_an_empty_table_passes_every_stage(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
