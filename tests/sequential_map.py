"""Plain Python versions of map analyses, which read all rows one by one."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

KINDS = ("node", "way", "relation")


def latest(rows):
    """The row stored last of each (kind, id)."""
    found = {}
    for row in sorted(rows, key=lambda r: (r["source"].encode(), r["block_id"], r["pos"])):
        found[row["entity_type"], row["id"]] = row
    return found


def of_kind(rows, kind):
    return {key[1]: row for key, row in latest(rows).items() if key[0] == kind}


def connected_way_networks(rows):
    ways = of_kind(rows, "way")
    parent = {way: way for way in ways}

    def top(way):
        while parent[way] != way:
            parent[way] = parent[parent[way]]
            way = parent[way]
        return way

    first = {}
    for way, row in ways.items():
        for node in row["node_refs"] or []:
            a, b = sorted((top(way), top(first.setdefault(node, way))))
            parent[b] = a
    sizes = Counter(top(way) for way in ways)
    return [(way, top(way), sizes[top(way)]) for way in ways]


def metres(a, b):
    """By the angle between the points' vectors, from their cross and dot products."""
    def vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)
    u, v = vector(*a), vector(*b)
    cross = (u[1] * v[2] - u[2] * v[1], u[2] * v[0] - u[0] * v[2], u[0] * v[1] - u[1] * v[0])
    return 6371008.8 * math.atan2(math.hypot(*cross), sum(x * y for x, y in zip(u, v)))


def way_network_edges(rows):
    nodes = of_kind(rows, "node")
    lists = {way: [n for i, n in enumerate(refs) if i == 0 or n != refs[i - 1]]
             for way, row in of_kind(rows, "way").items() for refs in [row["node_refs"] or []]}
    listed = Counter(n for refs in lists.values() for n in refs)
    vertices = {n for n, count in listed.items() if count > 1} | {refs[i] for refs in lists.values() if refs for i in (0, -1)}
    edges = []
    for way, refs in lists.items():
        cuts = [i for i, node in enumerate(refs) if node in vertices]
        for edge, (start, end) in enumerate(zip(cuts, cuts[1:])):
            points = [nodes.get(n) and (nodes[n]["lat"], nodes[n]["lon"]) for n in refs[start:end + 1]]
            known = all(p and None not in p for p in points)
            edges.append((way, edge, refs[start], refs[end], end - start + 1,
                          sum(map(metres, points, points[1:])) if known else None))
    return edges


def merge_extracts(rows):
    ordered = sorted(latest(rows).items(), key=lambda item: (KINDS.index(item[0][0]), item[0][1]))
    return [(seq, row) for seq, (_, row) in enumerate(ordered)]


def area_extract(rows, south, west, north, east):
    found = latest(rows)
    inside = {i for (kind, i), r in found.items() if kind == "node" and None not in (r["lat"], r["lon"])
              and south <= r["lat"] <= north and west <= r["lon"] <= east}
    ways = {i for (kind, i), r in found.items() if kind == "way" and inside.intersection(r["node_refs"] or [])}
    kept = {("way", i) for i in ways} | {("node", i) for i in inside}
    kept |= {("node", n) for i in ways for n in found["way", i]["node_refs"] if ("node", n) in found}
    kept |= {key for key, r in found.items() if key[0] == "relation"
             and any((m["member_type"], m["member_id"]) in kept for m in r["members"] or [])}
    return [found[key] for key in kept]


def relation_extents(rows):
    found = latest(rows)
    extents = []
    for kind, relation in found:
        if kind != "relation":
            continue
        reached, open_ = set(), [(kind, relation)]
        while open_:
            key = open_.pop()
            if key in reached:
                continue
            reached.add(key)
            row = found.get(key)
            if row and key[0] == "relation":
                open_ += [(m["member_type"], m["member_id"]) for m in row["members"] or []]
            elif row and key[0] == "way":
                open_ += [("node", n) for n in row["node_refs"] or []]
        points = [(found[k]["lat"], found[k]["lon"]) for k in reached if k[0] == "node" and k in found]
        placed = [p for p in points if None not in p]
        lats, lons = zip(*placed) if placed else ([None], [None])
        extents.append((relation, len(placed), min(lats), min(lons), max(lats), max(lons),
                        all(k in found for k in reached) and len(placed) == len(points)))
    return extents


def edit_sessions(rows):
    times = defaultdict(list)
    for row in rows:
        if row["uid"] and row["edited_at"]:
            times[row["uid"]].append((row["edited_at"], row["entity_type"], row["id"], row["changeset"]))
    sessions = []
    for uid, edits in times.items():
        edits.sort(key=lambda e: e[0])
        groups = []
        for edit in edits:
            if groups and edit[0] - groups[-1][-1][0] <= timedelta(minutes=60):
                groups[-1].append(edit)
            else:
                groups.append([edit])
        sessions += [(uid, g[0][0], g[-1][0], len({e[:3] for e in g}), len({e[1:3] for e in g}),
                      len({e[3] for e in g} - {None})) for g in groups]
    return sessions


def tag_usage(rows):
    tags, keys = defaultdict(Counter), Counter()
    for (kind, _), row in latest(rows).items():
        pairs = {(t["key"], t["value"]) for t in row["tags"] if t["key"] is not None}
        keys.update({key for key, _ in pairs})
        for pair in pairs:
            tags[pair][kind] += 1
    return [(key, value, *[n[kind] for kind in KINDS], keys[key]) for (key, value), n in tags.items()]


def apply_map_changes(nodes, ways, changes):
    states = defaultdict(list)
    for r in nodes:
        states["node", r["node_id"]].append((r["version"], -1, "", r["lat"], r["lon"], None))
    for r in ways:
        states["way", r["way_id"]].append((r["version"], -1, "", None, None, r["node_refs"]))
    for r in changes:
        states[r["entity_type"], r["entity_id"]].append(
            (r["version"], r["change_id"], r["action"], r["lat"], r["lon"], r["node_refs"]))
    last = {key: max(found, key=lambda s: s[:2]) for key, found in states.items()}
    return [(*key, s[0], *s[3:]) for key, s in last.items() if s[2] != "delete"]


def relation_rings(ways, relations):
    lists = {w["way_id"]: w["node_refs"] for w in ways if len(w["node_refs"]) > 1}
    found = []
    for relation in relations:
        left = {m["member_id"] for m in relation["members"] if m["member_type"] == "way"} & lists.keys()
        while left:
            group, open_ = set(), {min(left)}
            while open_:
                group |= open_
                ends = {lists[w][i] for w in group for i in (0, -1)}
                open_ = {w for w in left - group if ends & {lists[w][0], lists[w][-1]}}
            left -= group
            ends = Counter(lists[w][i] for w in group for i in (0, -1))
            status = "branched" if max(ends.values()) > 2 else "open" if min(ends.values()) < 2 else "ring"
            nodes, rest = None, group - {min(group)}
            if status == "ring":
                nodes = list(lists[min(group)])
                while rest:
                    way = next(w for w in rest if nodes[-1] in (lists[w][0], lists[w][-1]))
                    rest.remove(way)
                    nodes += (lists[way] if lists[way][0] == nodes[-1] else lists[way][::-1])[1:]
            found.append((relation["relation_id"], min(group), len(group), status, nodes))
    return found


def grid(node):
    return round(node["lon"] * 1e7), round(node["lat"] * 1e7)


def turn(a, b, p):
    return (b[0] - a[0]) * (p[1] - a[1]) - (p[0] - a[0]) * (b[1] - a[1])


def areas_around_nodes(nodes, ways, relations):
    places = {n["node_id"]: grid(n) for n in nodes}
    rings = defaultdict(list)
    for relation, _, _, _, refs in relation_rings(ways, relations):
        rings[relation].append([places.get(n) for n in refs or [None]])
    found = []
    for node in nodes:
        p = grid(node)
        for relation, area in rings.items() if node["amenity"] is not None else ():
            if any(None in ring for ring in area):
                continue
            sides = [side for ring in area for side in zip(ring, ring[1:])]
            border = any(turn(a, b, p) == 0 and min(a[0], b[0]) <= p[0] <= max(a[0], b[0])
                         and min(a[1], b[1]) <= p[1] <= max(a[1], b[1]) for a, b in sides)
            crossed = sum((a[1] > p[1]) != (b[1] > p[1]) and (turn(a, b, p) > 0) == (b[1] > a[1]) for a, b in sides)
            if border or crossed % 2:
                found.append((node["node_id"], relation, border))
    return found


def segments(nodes, ways):
    places = {n["node_id"]: n for n in nodes}
    for way in ways:
        refs = way["node_refs"] if way["highway"] is not None else []
        for i, (a, b) in enumerate(zip(refs, refs[1:])):
            if a in places and b in places:
                yield way, i, places[a], places[b]


def crossing_ways_without_node(nodes, ways):
    """All pairs of segments, those first that begin further west."""
    found, active = [], []
    roads = [(way["way_id"], i, way["layer"] or 0, grid(a), grid(b)) for way, i, a, b in segments(nodes, ways)]
    for road in sorted(roads, key=lambda r: min(r[3][0], r[4][0])):
        _, _, layer, a, b = road
        active = [other for other in active if max(other[3][0], other[4][0]) >= min(a[0], b[0])]
        for other in active:
            c, d = other[3:]
            if (layer == other[2] and road[0] != other[0] and turn(a, b, c) * turn(a, b, d) < 0
                    and turn(c, d, a) * turn(c, d, b) < 0):
                found.append(tuple(x for r in sorted((road, other)) for x in r[:2]))
        active.append(road)
    return found


def nodes_within_distance(nodes, ways, limit=1000):
    edges = defaultdict(dict)
    for _, _, a, b in segments(nodes, ways):
        length = metres((a["lat"], a["lon"]), (b["lat"], b["lon"]))
        edges[a["node_id"]][b["node_id"]] = edges[b["node_id"]][a["node_id"]] = length
    found = []
    for start in [n["node_id"] for n in nodes if n["highway"] == "bus_stop"]:
        known, changed = {start: 0.0}, [start]
        while changed:  # shorter ways are looked for until none is left
            node = changed.pop()
            for other, length in edges[node].items():
                if known[node] + length < min(known.get(other, math.inf), limit + 1e-9):
                    known[other] = known[node] + length
                    changed.insert(0, other)
        found += [(start, node, distance) for node, distance in known.items()]
    return found
