"""Generated small tables (Hypothesis) against a plain-Python model of the
keyed laws: upsert replaces per key, insert-if-absent keeps stored rows and
adds the lowest candidate of each new key; null keys compare equal."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.operators.keyed import insert_if_absent, upsert

keys = st.one_of(st.none(), st.sampled_from(["a", "b", "C", " a", "é"]))
values = st.one_of(st.none(), st.integers(-3, 3))
rows = st.lists(st.tuples(keys, values), max_size=8)
SCHEMA = "k string, v int"
RUN = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _lowest(vs):
    present = sorted(v for v in vs if v is not None)
    return present[0] if present else None


def _as_set(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


@RUN
@given(stored=rows, batch=rows)
def test_upsert_matches_dict_model(spark, stored, batch):
    stored = list({k: v for k, v in stored}.items())  # a stored table holds one row per key
    batch = list({k: v for k, v in batch}.items())
    model = dict(stored)
    model.update(dict(batch))
    got = upsert(spark.createDataFrame(stored, SCHEMA), spark.createDataFrame(batch, SCHEMA), ["k"])
    assert _as_set(got) == sorted(map(repr, model.items()))


@RUN
@given(stored=rows, batch=rows)
def test_insert_if_absent_matches_model(spark, stored, batch):
    stored = list({k: v for k, v in stored}.items())
    stored_keys = {k for k, _ in stored}
    candidates = {}
    for k, v in batch:
        candidates.setdefault(k, []).append(v)
    model = sorted(repr((k, _lowest(vs))) for k, vs in candidates.items() if k not in stored_keys)
    got = insert_if_absent(spark.createDataFrame(stored, SCHEMA), spark.createDataFrame(batch, SCHEMA), ["k"])
    assert _as_set(got) == model
