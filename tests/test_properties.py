"""Random small maps: the distributed analyses agree with plain sequential models."""

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from entity_builder import Map, frame
from mapaudit.operators import geometry, integrity, topology

NODE_IDS = st.integers(min_value=1, max_value=12)


@st.composite
def maps(draw):
    """Two files of nodes and ways in random stored order, some blocks repeated."""
    files = []
    for source in ("a.osm.pbf", "b.osm.pbf"):
        m = Map(source)
        for block in range(draw(st.integers(1, 3))):
            m.block(block + 1)
            for _ in range(draw(st.integers(0, 6))):
                if draw(st.booleans()):
                    m.node(draw(NODE_IDS), lat=draw(st.integers(-5, 5)), lon=draw(st.integers(-5, 5)))
                else:
                    m.way(draw(st.integers(100, 106)), draw(st.lists(NODE_IDS, max_size=5)))
        files.append(m)
    rows = [r for m in files for r in m.rows]
    repeated = draw(st.lists(st.sampled_from(rows), max_size=3)) if rows else []
    return rows + repeated


def to_frame(spark, rows):
    m = Map()
    m.rows = rows
    return frame(spark, m)


def sequential_first_violation(rows):
    """Walk each file in stored order, remembering the node ids seen so far."""
    out = {}
    for source in {r[0] for r in rows}:
        seen = set()
        stored = sorted({(r[1], r[2]): r for r in rows if r[0] == source}.values(),
                        key=lambda r: (r[1], r[2]))
        nodes_at = defaultdict(list)
        for r in stored:
            if r[3] == "node":
                nodes_at[(r[1], r[2])].append(r[4])
        for r in stored:
            if r[3] == "node":
                seen.add(r[4])
            elif r[3] == "way":
                unknown = [n for n in r[7] if n not in seen]
                if unknown:
                    out[source] = (r[4], unknown[0])
                    break
    return out


FAST = settings(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


@FAST
@given(rows=maps())
def test_first_forward_reference_matches_a_sequential_walk(spark, rows):
    got = {r.source: (r.way_id, r.node_id)
           for r in integrity.first_forward_reference(to_frame(spark, rows)).collect()}
    assert got == sequential_first_violation(rows)


@FAST
@given(rows=maps())
def test_midway_junctions_match_brute_force(spark, rows):
    refs = defaultdict(list)
    for r in rows:
        if r[3] == "way":
            for i, n in enumerate(r[7]):
                refs[n].append((r[4], i == 0 or i == len(r[7]) - 1))
    expected = {n: sorted(w for w, _ in lst) for n, lst in refs.items()
                if len(lst) > 2 and not all(end for _, end in lst)}
    got = {r.node_id: list(r.way_ids) for r in topology.midway_junctions(to_frame(spark, rows)).collect()}
    assert got == expected


@FAST
@given(rows=maps())
def test_way_geometries_match_brute_force(spark, rows):
    latest = {}
    for r in sorted((r for r in rows if r[3] == "node"), key=lambda r: (r[0], r[1], r[2])):
        latest[r[4]] = (r[5], r[6])
    expected = Counter()
    for r in rows:
        if r[3] == "way":
            pts = tuple(latest.get(n) for n in r[7])
            expected[(r[4], r[0], r[1], r[2], pts)] += 1
    got = Counter()
    for r in geometry.way_geometries(to_frame(spark, rows)).collect():
        pts = tuple(None if p is None else (p.lat, p.lon) for p in r.points)
        got[(r.way_id, r.source, r.block_id, r.pos, pts)] += 1
        assert r.n_missing == sum(p is None for p in pts)
    assert got == expected


@FAST
@given(rows=maps())
def test_results_do_not_depend_on_partitioning(spark, rows):
    df = to_frame(spark, rows)
    one = sorted(integrity.forward_references(df.coalesce(1)).collect())
    many = sorted(integrity.forward_references(df.repartition(7)).collect())
    assert one == many
