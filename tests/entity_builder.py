"""Small entity tables built row by row for hand-computed cases."""

SCHEMA = ("source string, block_id bigint, pos bigint, entity_type string, id bigint, "
          "lat double, lon double, node_refs array<bigint>, "
          "members array<struct<member_id:bigint,member_type:string,role:string>>, "
          "tags array<struct<key:string,value:string>>")


class Map:
    """Entities of one file, stored in the order they are added."""

    def __init__(self, source="test.osm.pbf", block_id=1):
        self.source = source
        self.block_id = block_id
        self.pos = 0
        self.rows = []

    def _add(self, kind, entity_id, lat=None, lon=None, refs=None, members=None, block_id=None):
        self.rows.append((self.source, self.block_id if block_id is None else block_id, self.pos,
                          kind, entity_id, lat, lon, refs, members, []))
        self.pos += 1
        return self

    def node(self, entity_id, lat=0.0, lon=0.0, **kw):
        return self._add("node", entity_id, lat=float(lat), lon=float(lon), **kw)

    def way(self, entity_id, refs, **kw):
        return self._add("way", entity_id, refs=list(refs), **kw)

    def relation(self, entity_id, members, **kw):
        return self._add("relation", entity_id,
                         members=[(m, t, "") for m, t in members], **kw)

    def block(self, block_id):
        self.block_id = block_id
        self.pos = 0
        return self


def frame(spark, *maps):
    rows = [r for m in maps for r in m.rows]
    return spark.createDataFrame(rows, SCHEMA)
