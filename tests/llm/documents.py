"""Small tables that the tests build; all texts and ids are made up for the tests."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, target string, row string"


def documents(spark, rows):
    """Rows of (doc_id, text, lang, source) as documents, with columns whose names clash with results."""
    full = [(i, t, lang, s, None if t is None else len(t), -1, "t", "r") for i, t, lang, s in rows]
    return spark.createDataFrame(full, SCHEMA)


ODD = [
    (5, "alpha beta gamma", "en", "web"), (9, "alpha beta gamma", None, None), (1, "", "de", "web"),
    (2, None, "en", "books"), (3, "alpha beta gamma ", "en", "web"), (4, "Alpha beta gamma", "fr", None),
    (7, "ü ß word\tnext\nline", "de", "books"), (8, "wörd " * 40_000, "de", "web"), (8, "wörd " * 40_000, "de", "web"),
    (None, "alpha beta gamma", "en", "zines"), (None, None, None, None), (12, "alph", "en", "zines"),
]
