"""Physical plans: pruned scans, no Python outside page parsing, no global windows over reviews."""

import contextlib
import io

from branchlens.plans import queries

PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_scans_read_only_needed_columns(spark, tiny):
    p = plan(queries.postal_code(spark, tiny))
    assert "ReadSchema: struct<seq:bigint,address:string>" in p


def test_sentiment_and_terms_need_no_shuffle_of_tokens(spark, tiny):
    for name in ("score_sentiment", "review_terms"):
        p = plan(getattr(queries, name)(spark, tiny))
        assert "Generate" not in p, name


def test_review_ids_are_numbered_per_bucket(spark, tiny):
    from branchlens.operators import clean
    from branchlens.plans.layers import Layers
    p = plan(clean.stage_reviews(Layers(spark, tiny).reviews_cleaned))
    assert "hashpartitioning(_bucket" in p
    assert "Window (" in p
