"""Find register keys by name, despite small misspellings.

A listed name is cut into two parts more than the edits allowed, so at least
two parts come through unchanged and can be found in the other name, moved by
no more than the edits before them.  Names are joined on such pairs of parts,
which hold about half of a name, and the distance of each pair found is then
worked out in full.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regledger.functions.names import plain_name
from regledger.schema import KEY


def _part_pairs(most: int) -> list[tuple[int, int]]:
    return list(combinations(range(most + 2), 2))


def _moves(most: int) -> list[tuple[int, int, int]]:
    """How far the first part, the second part and the end of a name can be moved by ``most`` edits."""
    reach = range(-most, most + 1)
    return [m for m in product(reach, repeat=3) if abs(m[0]) + abs(m[1] - m[0]) + abs(m[2] - m[1]) <= most]


def _parts_key(name: str, length: Column, first: Column, second: Column, most: int, moved: tuple = (0, 0)) -> Column:
    """Two parts of a name of ``length``, read ``moved`` characters further on; NULL where they leave the name."""
    found, inside = [], F.lit(True)
    for part, by in zip((first, second), moved):
        cut = lambda n: F.floor(length * n / (most + 2)).cast("int")
        start, end = cut(part) + by, cut(part + 1) + by
        found.append(F.substring(F.col(name), start + 1, end - start))
        inside = inside & (start >= 0) & (end <= F.char_length(name))
    return F.when(inside, F.xxhash64(length, first, second, *found))


def similar_names(asked: DataFrame, listed: DataFrame, most: int = 2) -> DataFrame:
    """All pairs of an ``asked`` and a ``listed`` name at most ``most`` edits apart: asked, listed, distance.

    An edit inserts, deletes or replaces one character.  Both tables have a
    column ``name`` without repeats; NULL and '' are similar to nothing.
    """
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in _part_pairs(most)])
    index = listed.where("name <> ''").select(F.col("name").alias("listed"), F.explode(pairs).alias("p"))
    index = index.select("listed", _parts_key("listed", F.char_length("listed"), F.col("p.i"), F.col("p.j"), most).alias("_key"))

    moves = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip("abc", m)]) for m in _moves(most)])
    wanted = asked.where("name <> ''").select(F.col("name").alias("asked"), F.explode(moves).alias("m"))
    wanted = wanted.select("asked", "m", F.explode(pairs).alias("p"))
    key = _parts_key("asked", F.char_length("asked") - F.col("m.c"), F.col("p.i"), F.col("p.j"), most, (F.col("m.a"), F.col("m.b")))
    wanted = wanted.where(F.char_length("asked") > F.col("m.c")).select("asked", key.alias("_key")).distinct()

    near = wanted.join(index, "_key").select("asked", "listed", F.levenshtein("asked", "listed", most).alias("distance"))
    return near.where("distance >= 0").distinct()


def find_by_name(clients: DataFrame, register: DataFrame, most: int = 2, key: str = KEY) -> DataFrame:
    """The register keys whose names are nearest to each client's: client_nm, the key, distance.

    ``clients`` has client_nm, ``register`` the key and client_nm, both with
    any repeats.  Case, spaces and punctuation don't count.  Keys more than
    ``most`` edits away are not found; ties all stay.  NULL and '' are no
    key, and a name without letters or digits matches nothing.

    Clients whose name is listed as it is are served by a plain join; only
    the other names are searched for.
    """
    asked = clients.select("client_nm", plain_name("client_nm").alias("name")).where("name <> ''").distinct()
    keyed = register.where(F.col(key) != "").select(key, plain_name("client_nm").alias("name")).where("name <> ''").distinct()
    names, listed = asked.select("name").distinct(), keyed.select("name").distinct()
    near = similar_names(names.join(listed, "name", "left_anti"), listed, most)
    least = near.groupBy("asked").agg(F.min("distance").alias("_least"))
    nearest = near.join(least, "asked").where(F.col("distance") == F.col("_least")).select(F.col("asked").alias("_asked"), F.col("listed").alias("name"), "distance")
    same = names.join(listed, "name", "left_semi").select(F.col("name").alias("_asked"), "name", F.lit(0).alias("distance"))
    keys = same.unionByName(nearest).join(keyed, "name").select("_asked", key, "distance").distinct()
    return asked.join(keys, F.col("name") == F.col("_asked")).select("client_nm", key, "distance")
