"""Branches as places: one row for each, under its own bank, links to the same one, and the nearest one of another bank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchlens.functions import columns as C
from branchlens.operators.graph import smallest_reached
from branchlens.operators.joins import lookup_join

EARTH_KM = 6371.0
#: Cells are split until none holds more than so many places, or they are about ten metres wide.
CELL_PLACES = 16
DEEPEST = 20
#: Levels between checkpoints of the search.
_LEVELS_EACH = 5
_AXES = ("x", "y", "z")
#: Links to one branch are at most so far apart.
SAME_KM = 0.1


def place_name(url) -> Column:
    """The name in a place link, decoded; '' when the link has none. A '%' that starts no escape stands for itself."""
    coded = F.regexp_extract(C.col(url), "/maps/place/([^/]*)", 1)
    return F.url_decode(F.regexp_replace(coded, "%(?![0-9A-Fa-f]{2})", "%25"))


def banks_in_names(names: DataFrame, banks: DataFrame) -> DataFrame:
    """(branch_url, found): the bank whose name comes first in the place's name, ignoring case.

    Of names that start together the longest wins, then the first in binary order. Every piece
    of a place name as long as the shortest bank name is looked up among the beginnings of bank
    names, so the work does not grow with the number of banks. Places without a bank are left out.
    """
    wanted = banks.where("bank_name <> ''").select("bank_name", F.lower("bank_name").alias("_bank")).distinct()
    shortest = wanted.agg(F.min(F.length("_bank"))).first()[0]
    if shortest is None:
        return names.select("branch_url", F.lit(None).cast("string").alias("found")).limit(0)
    text = names.select("branch_url", F.lower("name").alias("_name")).where(F.length("_name") >= shortest)
    pieces = text.withColumn("_at", F.explode(F.sequence(F.lit(1), F.length("_name") - shortest + 1)))
    pieces = pieces.withColumn("_start", F.substring("_name", F.col("_at"), F.lit(shortest)))
    hits = lookup_join(pieces, wanted.withColumn("_start", F.substring("_bank", 1, shortest)), ["_start"], "inner", salt_source="branch_url")
    hits = hits.where(F.substring("_name", F.col("_at"), F.length("_bank")) == F.col("_bank"))
    best = F.min(F.struct("_at", -F.length("bank_name"), "bank_name"))
    return hits.groupBy("branch_url").agg(best.alias("_best")).select("branch_url", F.col("_best.bank_name").alias("found"))


def consolidate_branches(raw_branches: DataFrame, banks: DataFrame) -> DataFrame:
    """One row for each place link, and for each listing without one, under the bank that its name tells.

    Listed values are those of the link's last listing. A link that names no bank keeps the bank
    of its first listing. ``listed_banks`` are all banks whose search found it.
    """
    fields = ["branch_name", "address", "rating", "review_count"]
    linked = raw_branches.where("branch_url is not null").groupBy("branch_url").agg(
        F.max(F.struct("seq", *fields)).alias("last"), F.min(F.struct("seq", "bank_name"))["bank_name"].alias("first_bank"),
        F.array_sort(F.collect_set("bank_name")).alias("listed_banks"), F.count("*").alias("listings"))
    found = banks_in_names(linked.select("branch_url", place_name("branch_url").alias("name")), banks)
    linked = linked.join(found, "branch_url", "left").select(
        "last.seq", F.coalesce("found", "first_bank").alias("bank_name"), "last.branch_name", "branch_url",
        "last.address", "last.rating", "last.review_count", "listed_banks", "listings")
    alone = raw_branches.where("branch_url is null").select(
        "seq", "bank_name", "branch_name", "branch_url", "address", "rating", "review_count",
        F.array_compact(F.array("bank_name")).alias("listed_banks"), F.lit(1).cast("long").alias("listings"))
    return linked.unionByName(alone)


def with_coordinates(branches: DataFrame) -> DataFrame:
    """Adds ``lat`` and ``lon`` from the place link; branches without valid ones are left out."""
    number = "(-?[0-9]+(?:\\.[0-9]+)?)"
    part = lambda i: F.regexp_extract("branch_url", f"!3d{number}!4d{number}", i).try_cast("double")
    return branches.withColumns({"lat": part(1), "lon": part(2)}).where("abs(lat) <= 90 and abs(lon) <= 180")


def _on_globe(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """A point's place on a globe of radius 1, from its angles in radians."""
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)


def _km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """The distance over ground between two points given in radians."""
    sine = lambda a, b: F.pow(F.sin((a - b) / 2), 2)
    bent = sine(lat, other_lat) + F.cos(lat) * F.cos(other_lat) * sine(lon, other_lon)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(bent, F.lit(1.0))))


def same_places(raw_branches: DataFrame, raw_reviews: DataFrame, banks: DataFrame) -> DataFrame:
    """Every link that branches or reviews carry, with ``place_url``, one link that stands for its branch.

    Two links lead to one branch if they lie within ``SAME_KM``, name the same bank, and their
    names share at least half of all their words. That also joins what a third link connects.
    ``place_url`` is the smallest listed link of the branch, or the smallest of all if none is
    listed. ``reviews`` counts the link's own reviews.

    Links that agree in bank, point and words are one spot, however many they are. Spots are
    compared only with those of the same bank in their own or a neighbouring cell of the globe.
    """
    listed = raw_branches.where("branch_url is not null").select("branch_url", F.lit(True).alias("listed"), F.lit(0).cast("long").alias("reviews"))
    reviewed = raw_reviews.where("branch_url is not null").groupBy("branch_url").agg(F.count("*").alias("reviews"))
    urls = listed.union(reviewed.select("branch_url", F.lit(False), "reviews")).groupBy("branch_url").agg(
        F.max("listed").alias("listed"), F.sum("reviews").alias("reviews")).checkpoint()

    named = urls.select("branch_url", place_name("branch_url").alias("name"))
    words = F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower("name"), F.lit(r"([\p{L}\p{N}_]+)"), 1)))
    located = with_coordinates(named.withColumn("words", words)).join(banks_in_names(named, banks), "branch_url")
    located = located.select("branch_url", "found", "lat", "lon", "words").checkpoint()
    spot = ["found", "lat", "lon", "words"]
    spots = located.groupBy(*spot).agg(F.min("branch_url").alias("spot"))

    lat, lon = F.radians("lat"), F.radians("lon")
    # A little wider than the limit, so that rounding never puts a pair two cells apart.
    cells = [F.floor(v * (EARTH_KM / SAME_KM / 1.001)) for v in _on_globe(lat, lon)]
    around = F.explode(F.array(*[F.lit(i) for i in (-1, 0, 1)]))
    here = spots.select("found", "spot", "words", lat.alias("lat"), lon.alias("lon"), *[c.alias(a) for a, c in zip(_AXES, cells)])
    near = here
    for a in _AXES:
        near = near.withColumn("_step", around).withColumn(a, F.col(a) + F.col("_step")).drop("_step")
    near = near.select("found", *_AXES, *[F.col(c).alias(f"_{c}") for c in ("spot", "words", "lat", "lon")])
    alike = 2 * F.size(F.array_intersect("words", "_words")) >= F.size(F.array_union("words", "_words"))
    pairs = here.join(near, ["found", *_AXES]).where("spot < _spot").where(alike)
    links = pairs.where(_km(F.col("lat"), F.col("lon"), F.col("_lat"), F.col("_lon")) <= SAME_KM)
    roots = smallest_reached(links.select(F.col("spot").alias("a"), F.col("_spot").alias("b")))

    members = lookup_join(located, spots, spot, "inner", salt_source="branch_url").select("branch_url", F.col("spot").alias("node"))
    members = lookup_join(members, roots, ["node"], "left", salt_source="branch_url").select("branch_url", F.coalesce("root", "node").alias("place"))
    placed = urls.join(members, "branch_url", "left").withColumn("place", F.coalesce("place", "branch_url"))
    first = placed.groupBy("place").agg(F.min(F.struct(~F.col("listed"), "branch_url"))["branch_url"].alias("place_url"))
    return lookup_join(placed, first, ["place"], "inner", salt_source="branch_url").select("branch_url", "place_url", "listed", "reviews")


def _cell(level: int, prefix: str = "") -> Column:
    """The cube that holds a point when the cube around the globe is halved ``level`` times each way."""
    return F.struct(*[F.shiftright(prefix + a, DEEPEST - level).alias(a) for a in _AXES])


def _apart(level: int, nearest: bool) -> Column:
    """The least, or the greatest, squared distance between points of the cells ``q`` and ``c``."""
    side, total = 2.0 ** (1 - level), F.lit(0.0)
    for a in _AXES:
        steps = F.abs(F.col(f"q.{a}") - F.col(f"c.{a}"))
        total = total + F.pow((F.greatest(steps - 1, F.lit(0)) if nearest else steps + 1) * side, 2)
    return total


def nearest_competitor(branches: DataFrame) -> DataFrame:
    """Each branch with coordinates, and the nearest branch of another bank, however far.

    The search is exact. The globe lies in a cube that is halved again and again. A pair of
    cells, one with branches of a bank and one with branches of others, is dropped as soon as
    another cell must hold a nearer one. Only the last pairs' branches are compared, so neither
    lone branches nor banks of different regions meet all others.
    """
    fields = ["branch_url", "bank_name", "rating"]
    rows = with_coordinates(branches).select(*fields, "lat", "lon").withColumn("bank", F.coalesce(F.concat(F.lit("="), F.col("bank_name")), F.lit("-")))
    lat, lon = F.radians("lat"), F.radians("lon")
    on_globe = dict(zip(_AXES, _on_globe(lat, lon)))
    grid = lambda v: F.least(F.floor((v + 1) * (1 << DEEPEST - 1)), F.lit((1 << DEEPEST) - 1)).cast("long")
    rows = rows.withColumns({a: grid(v) for a, v in on_globe.items()}).checkpoint()
    places = rows.select("bank", "lat", "lon", *_AXES).distinct()
    # Of the branches at one point, the first of each bank can be nearest, and the first two banks suffice.
    firsts = rows.groupBy("bank", "lat", "lon", *_AXES).agg(F.min(F.struct("branch_url", "bank_name", "rating")).alias("found"))
    here = Window.partitionBy("lat", "lon").orderBy("found.branch_url", "bank")
    targets = firsts.withColumn("_n", F.row_number().over(here)).where("_n <= 2").drop("_n").checkpoint()
    crowds = targets.select(F.explode(F.array(*[F.struct(F.lit(i).alias("level"), _cell(i).alias("cell")) for i in range(DEEPEST + 1)])).alias("at"))
    crowds = crowds.groupBy("at").count().groupBy("at.level").agg(F.max("count").alias("most"))
    depth = crowds.where(F.col("most") <= CELL_PLACES).agg(F.min("level")).first()[0]
    depth = DEEPEST if depth is None else depth

    pairs = places.select("bank", _cell(0).alias("q"), _cell(0).alias("c")).distinct()
    for level in range(1, depth + 1):
        asking = places.select("bank", _cell(level - 1).alias("q"), _cell(level).alias("_q")).distinct()
        held = targets.groupBy(_cell(level - 1).alias("c"), _cell(level).alias("_c")).agg(F.min("bank").alias("_low"), F.max("bank").alias("_high"))
        pairs = pairs.join(asking, ["bank", "q"]).join(held, "c").where("_low <> bank or _high <> bank")
        pairs = pairs.select("bank", F.col("_q").alias("q"), F.col("_c").alias("c"))
        enough = F.min(_apart(level, False)).over(Window.partitionBy("bank", "q"))
        pairs = pairs.withColumn("_enough", enough).where(_apart(level, True) <= F.col("_enough")).drop("_enough")
        if level % _LEVELS_EACH == 0:
            pairs = pairs.checkpoint()

    near = targets.select(_cell(depth).alias("c"), F.col("bank").alias("_bank"), F.radians("lat").alias("_lat"), F.radians("lon").alias("_lon"), "found")
    met = places.withColumn("q", _cell(depth)).join(pairs, ["bank", "q"]).join(near, "c").where("bank <> _bank")
    km = _km(lat, lon, F.col("_lat"), F.col("_lon"))
    best = met.groupBy("bank", "lat", "lon").agg(F.min(F.struct(km.alias("km"), "found")).alias("best"))
    return lookup_join(rows, best, ["bank", "lat", "lon"], "left", salt_source="branch_url").select(
        "branch_url", "bank_name", F.col("best.found.bank_name").alias("competitor_bank"), F.col("best.found.branch_url").alias("competitor_url"),
        F.col("best.km").alias("distance_km"), (C.nan_to_null("rating") - C.nan_to_null("best.found.rating")).alias("rating_gap"))
