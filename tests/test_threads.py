from tracelake import jobs
from tracelake.operators.threads import thread_depths
from tracelake.plans.pipeline import events_from_lines

SCHEMA = "session_id string, uuid string, parent_uuid string"


def brute_depths(nodes):
    """Follow parents one step at a time; None on cycles."""
    by_key = {(s, u): p for s, u, p in nodes}
    out = {}
    for s, u, _ in nodes:
        seen, cur, depth = set(), u, 0
        while True:
            p = by_key[(s, cur)]
            if p == "" or (s, p) not in by_key:
                out[(s, u)] = (depth, cur)
                break
            if cur in seen:
                out[(s, u)] = (None, None)
                break
            seen.add(cur)
            cur, depth = p, depth + 1
    return out


def test_chains_roots_and_cycles(spark):
    # Made-up thread shapes: a chain, a fork, a parent in another session, a self loop and a two-node cycle.
    nodes = [("s", f"n{i}", f"n{i-1}" if i else "") for i in range(40)]
    nodes += [("s", "f1", "n5"), ("s", "f2", "f1"), ("t", "x", "n3"), ("t", "loop", "loop"),
              ("t", "c1", "c2"), ("t", "c2", "c1"), ("t", "tail", "c1")]
    events = spark.createDataFrame(nodes, SCHEMA)
    got = {(r.session_id, r.uuid): (r.depth, r.root_uuid) for r in thread_depths(events).collect()}
    assert got == brute_depths(nodes)


def test_depths_on_tables(spark, sf001):
    got = {(r.session_id, r.uuid): (r.depth, r.root_uuid) for r in jobs.thread_depths(spark, sf001).collect()}
    from tracelake.sources.tables import read_log_tables
    session_lines, _ = read_log_tables(spark, sf001)
    nodes = (events_from_lines(session_lines, None).filter("session_id <> '' and uuid <> ''")
             .groupBy("session_id", "uuid").agg({"parent_uuid": "max"}).collect())
    expected = brute_depths([(r[0], r[1], r[2]) for r in nodes])
    assert got == expected
