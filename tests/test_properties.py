"""Randomised logs and extracts: the one-plan replays equal plain loops."""

import datetime as dt
import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from martforge.operators.incremental import delete_insert, replay_loads
from martforge.plans import subs
from tests import brute
from tests.oracle import rows_of_spark

BASE = dt.datetime(2026, 1, 1)
ORDER_SCHEMA = (
    "id string, customer string, store_id string, ordered_at timestamp_ntz, subtotal bigint, "
    "tax_paid bigint, order_total bigint, status string, payment_method string, "
    "updated_at timestamp_ntz, loaded_at timestamp_ntz"
)

order_rows = st.lists(
    st.tuples(
        st.integers(0, 6),                      # order id
        st.sampled_from([None, "c1", "c2"]),    # customer
        st.integers(0, 12),                     # order day
        st.one_of(st.none(), st.integers(-500, 5000)),  # total in cents
        st.integers(0, 20),                     # updated hour offset
        st.integers(0, 8),                      # load index
    ),
    min_size=1, max_size=25,
)


def _orders(rows):
    out = []
    for oid, cust, day, total, upd, load in rows:
        out.append({
            "id": f"o{oid}", "customer": cust, "store_id": None,
            "ordered_at": BASE + dt.timedelta(days=day, hours=3), "subtotal": None,
            "tax_paid": None, "order_total": total, "status": "completed", "payment_method": None,
            "updated_at": BASE + dt.timedelta(hours=upd),
            "loaded_at": BASE + dt.timedelta(days=load, hours=2),
        })
    return out


def _norm(rows):
    norm = []
    for r in rows:
        r = list(r)
        if isinstance(r[4], decimal.Decimal):
            r[4] = r[4].normalize()
        norm.append(tuple(r))
    return sorted(norm, key=str)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=order_rows, split=st.integers(0, 8))
def test_replay_equals_loop_on_random_logs(spark, rows, split):
    data = _orders(rows)
    raw = spark.createDataFrame([tuple(d.values()) for d in data], ORDER_SCHEMA)
    versions = subs.order_versions(raw)
    expected = _norm(brute.incremental_fact(data).values())
    loads = sorted({d["loaded_at"] for d in data})
    replay = replay_loads(versions, None, loads, 3)
    assert _norm(rows_of_spark(replay.replaced)) == expected
    replay.release()
    # the same loads applied in two runs
    cut = BASE + dt.timedelta(days=split, hours=2)
    first, rest = [load for load in loads if load <= cut], [load for load in loads if load > cut]
    if not first or not rest:
        return
    one = replay_loads(versions.where(versions.loaded_at <= cut), None, first, 3)
    prior = spark.createDataFrame(one.replaced.collect(), one.replaced.schema)
    one.release()
    two = replay_loads(versions, prior, rest, 3)
    assert _norm(rows_of_spark(delete_insert(prior, two.replaced, "customer_order_key"))) == expected
    two.release()


EXTRACT_SCHEMA = (
    "id string, name string, email string, subscription_status string, "
    "updated_at timestamp_ntz, loaded_at timestamp_ntz"
)
extract_rows = st.lists(
    st.tuples(
        st.integers(0, 4),                          # customer
        st.integers(0, 5),                          # extract index
        st.sampled_from(["n", "n ", "m"]),          # name (a trailing blank is a change)
        st.sampled_from([None, "a@x"]),             # email
        st.sampled_from(["active", "paused"]),      # status
        st.integers(0, 200),                        # updated_at offset in days
    ),
    min_size=1, max_size=30,
)
