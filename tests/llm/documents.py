"""Small tables of documents for the corpus operators; all texts are made up for the tests."""

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

#: Names that operators use inside; tables that have columns of these names must pass unharmed.
CLASHING = ("row", "id", "digest", "fp", "size", "copies", "step", "target", "seeds", "component", "group_fp", "text_sha256")


def documents(spark, rows, extra=False):
    """``rows`` holds (doc_id, text) or (doc_id, text, source)."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", None if r[1] is None else len(r[1])) for r in rows]
    df = spark.createDataFrame(full, SCHEMA)
    for name in CLASHING if extra else ():
        df = df.selectExpr("*", f"concat('{name}', doc_id) AS {name}")
    return df


def kept(df):
    """Sorted (doc_id, text), after checking that the extra columns still hold what they did."""
    rows = df.collect()
    for row in rows:
        for name in CLASHING if "row" in df.columns else ():
            assert row[name] == (None if row.doc_id is None else f"{name}{row.doc_id}")
    return sorted(((r.doc_id, r.text) for r in rows), key=repr)
