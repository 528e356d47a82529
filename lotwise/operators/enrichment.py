"""Road distances and sale-day weather from stored service responses.

The geocoding, routing and weather services were called once and their
answers stored as JSON text; these operators parse that text with
``from_json`` and join it to warehouse locations. Response tables hold one
row per place or place-day, so they are small next to the listings, but
nothing here assumes that: joins are plain equi-joins that adaptive
execution may turn into broadcasts when the runtime size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.text import strip

# Location labels that the geocoder does not know, mapped to a nearby city
# (keys are trimmed, upper-cased labels).
CITY_ALIASES = {
    "STRATHCONA COUNTY": "Sherwood Park",
    "ROCKY VIEW COUNTY": "Airdrie",
    "FOOTHILLS COUNTY": "Okotoks",
    "TSUU T'INA": "Calgary",
    "BANFF / CANMORE": "Canmore",
    "SOUTH LETHBRIDGE": "Lethbridge",
    "ALBERTA": "Edmonton",
    "OTHER": "Red Deer",
    "LANGDON": "Chestermere",
    "ACADIA": "Calgary",
    "SWEET GRASS": "Edmonton",
    "FOOTHILLS": "Calgary",
    "NORTHEAST CALGARY": "Calgary",
    "NORTHWEST CALGARY": "Calgary",
    "SOUTHEAST CALGARY": "Calgary",
    "SOUTHWEST CALGARY": "Calgary",
    "NORTH CENTRAL EDMONTON": "Edmonton",
    "SOUTHEAST EDMONTON": "Edmonton",
    "NORTHWEST EDMONTON": "Edmonton",
    "WEST EDMONTON": "Edmonton",
    "NORTHEAST EDMONTON": "Edmonton",
    "SOUTHWEST EDMONTON": "Edmonton",
}
# The weather job's own aliases; two counties map to other towns than above.
WEATHER_CITY_ALIASES = {
    "STRATHCONA COUNTY": "Sherwood Park",
    "ROCKY VIEW COUNTY": "Balzac",
    "FOOTHILLS COUNTY": "High River",
    "TSUU T'INA": "Calgary",
    "BANFF / CANMORE": "Canmore",
    "SOUTH LETHBRIDGE": "Lethbridge",
    "ALBERTA": "Edmonton",
    "OTHER": "Red Deer",
}
# WMO weather interpretation codes and their labels.
WMO_LABELS = {
    0: "Clear sky",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Fog",
    48: "Depositing rime fog",
    51: "Drizzle: Light",
    53: "Drizzle: Moderate",
    55: "Drizzle: Dense",
    56: "Freezing Drizzle: Light",
    57: "Freezing Drizzle: Dense",
    61: "Rain: Slight",
    63: "Rain: Moderate",
    65: "Rain: Heavy",
    66: "Freezing Rain: Light",
    67: "Freezing Rain: Heavy",
    71: "Snow fall: Slight",
    73: "Snow fall: Moderate",
    75: "Snow fall: Heavy",
    77: "Snow grains",
    80: "Rain showers: Slight",
    81: "Rain showers: Moderate",
    82: "Rain showers: Violent",
    85: "Snow showers: Slight",
    86: "Snow showers: Heavy",
    95: "Thunderstorm: Slight or moderate",
    96: "Thunderstorm with slight hail",
    99: "Thunderstorm with heavy hail",
}
HUBS = ["Edmonton", "Calgary"]

GEOCODE_SCHEMA = ("struct<results: array<struct<name: string, admin1: string, country: string, "
                  "longitude: double, latitude: double>>>")
ROUTE_SCHEMA = ("struct<code: string, routes: array<struct<distance: double, "
                "summary: struct<distance: double>>>>")
WEATHER_SCHEMA = ("struct<daily: struct<temperature_2m_mean: array<double>, "
                  "weathercode: array<int>>>")


def _map_literal(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def place_key(col: Column) -> Column:
    """Case- and space-insensitive key for matching place names."""
    return F.lower(strip(col))


def alias_city(city: Column, aliases: dict = CITY_ALIASES) -> Column:
    """Geocoder query for a location label: an alias, else the trimmed label."""
    key = F.upper(strip(city))
    return F.coalesce(F.try_element_at(_map_literal(aliases), key), strip(city))


def alias_city_weather(city: Column, aliases: dict = WEATHER_CITY_ALIASES) -> Column:
    """Weather query for a location: alias, then Calgary or Edmonton by substring, else as stored."""
    key = F.upper(strip(city))
    return F.coalesce(F.try_element_at(_map_literal(aliases), key),
                      F.when(key.contains("CALGARY"), F.lit("Calgary"))
                      .when(key.contains("EDMONTON"), F.lit("Edmonton")),
                      city)


def decode_weather_code(code: Column) -> Column:
    """Label of a WMO weather code; unknown or null codes give 'Other'."""
    return F.coalesce(F.try_element_at(_map_literal(WMO_LABELS), code.cast("int")), F.lit("Other"))


def _geocode_results(body: Column) -> Column:
    return F.from_json(body, GEOCODE_SCHEMA, {"mode": "PERMISSIVE"}).getField("results")


def pick_geocode(responses: DataFrame) -> DataFrame:
    """One place per response: first in Alberta, else first in Canada, else first."""
    results = _geocode_results(F.col("body"))
    alberta = F.filter(results, lambda r: r["admin1"] == "Alberta")
    canada = F.filter(results, lambda r: r["country"] == "Canada")
    pick = F.coalesce(F.get(alberta, 0), F.get(canada, 0), F.get(results, 0))
    return responses.select(
        "query", pick["name"].alias("name"), pick["admin1"].alias("admin1"),
        pick["country"].alias("country"), pick["longitude"].alias("longitude"),
        pick["latitude"].alias("latitude"))


def suggest_cities(responses: DataFrame, limit: int = 8) -> DataFrame:
    """Up to ``limit`` Alberta places per typed query of two or more characters."""
    results = _geocode_results(F.col("body"))
    kept = F.slice(F.filter(results, lambda r: (r["admin1"] == "Alberta") & (r["country"] == "Canada")),
                   1, limit)
    typed = responses.where(F.length(strip(F.col("query"))) >= 2)
    return (typed.select("query", F.posexplode(kept).alias("pos", "r"))
            .select("query", (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("r.name").alias("name"),
                    F.concat_ws(", ", F.col("r.name"), F.col("r.admin1")).alias("display_name"),
                    F.col("r.longitude").alias("longitude"), F.col("r.latitude").alias("latitude")))


def _route_km() -> Column:
    parsed = F.from_json(F.col("body"), ROUTE_SCHEMA, {"mode": "PERMISSIVE"})
    first = F.get(parsed.getField("routes"), 0)
    metres = (F.when(F.col("provider") == "ors", first.getField("summary").getField("distance"))
              .when((F.col("provider") == "osrm") & (parsed.getField("code") == "Ok"),
                    first.getField("distance")))
    return F.round(metres / 1000.0, 2)


def parse_route_responses(responses: DataFrame) -> DataFrame:
    """Road distance in km (2 decimals) from ORS or OSRM response bodies."""
    return responses.select("hub", "place", "provider", _route_km().alias("distance_km"))


def parse_weather_responses(responses: DataFrame) -> DataFrame:
    """First daily mean temperature (2 decimals) and weather code of each response."""
    daily = F.from_json(F.col("body"), WEATHER_SCHEMA, {"mode": "PERMISSIVE"}).getField("daily")
    temp = F.get(daily.getField("temperature_2m_mean"), 0)
    code = F.get(daily.getField("weathercode"), 0)
    return (responses.select("city_name", "weather_date", "fetched_at",
                             temp.alias("_t"), code.alias("weather_code"))
            .where(F.col("_t").isNotNull())
            .select("city_name", "weather_date", "fetched_at",
                    F.round(F.col("_t"), 2).cast("decimal(5,2)").alias("temperature_c"),
                    F.col("weather_code").cast("int").alias("weather_code")))


def hub_distances(locations: DataFrame, geocodes: DataFrame, routes: DataFrame,
                  provider: str = "ors", same_point_is_zero: bool = True,
                  hubs: list[str] = HUBS) -> DataFrame:
    """Road km from each hub to each location's place.

    ``locations`` carries ``query`` (the place name). Returns the input
    columns plus ``distance_from_<hub>_km`` for each hub. With
    ``same_point_is_zero`` a place at a hub's coordinates is 0 km away.
    """
    picked = pick_geocode(geocodes).select(place_key(F.col("query")).alias("_gkey"),
                                           "longitude", "latitude")
    # One pick per place key; the response table has one row per query.
    picked = picked.groupBy("_gkey").agg(F.first("longitude").alias("_lon"),
                                         F.first("latitude").alias("_lat"))
    # A route fetched more than once counts with its latest answer.
    parsed = (routes.where(F.col("provider") == provider)
              .select(place_key(F.col("hub")).alias("_hub"), place_key(F.col("place")).alias("_pkey"),
                      _route_km().alias("distance_km"), "fetched_at")
              .groupBy("_hub", "_pkey").agg(F.max_by("distance_km", "fetched_at").alias("distance_km")))
    out = locations.withColumn("_pkey", place_key(F.col("query"))) \
        .join(picked.withColumnRenamed("_gkey", "_pkey"), "_pkey", "left")
    # The hubs' own coordinates are two numbers each and travel as literals.
    hub_points = {r["_gkey"]: (r["_lon"], r["_lat"]) for r in
                  picked.where(F.col("_gkey").isin([h.lower() for h in hubs])).collect()}
    for hub in hubs:
        hk = hub.lower()
        d = parsed.where(F.col("_hub") == hk).select(
            "_pkey", F.col("distance_km").alias(f"_{hk}_km"))
        out = out.join(d, "_pkey", "left")
        dist = F.col(f"_{hk}_km")
        lon, lat = hub_points.get(hk, (None, None))
        if same_point_is_zero and lon is not None and lat is not None:
            same = (F.col("_lon") == F.lit(lon)) & (F.col("_lat") == F.lit(lat))
            dist = F.when(F.coalesce(same, F.lit(False)), F.lit(0.0)).otherwise(dist)
        out = out.withColumn(f"distance_from_{hk}_km", dist).drop(f"_{hk}_km")
    out = out.withColumn("_place_found", F.col("_lon").isNotNull())
    return out.drop("_pkey", "_lon", "_lat")


def distance_worklist(locations: DataFrame) -> DataFrame:
    """The locations that lack a road distance to either hub."""
    lacking = F.col("distance_from_edmonton_km").isNull() | F.col("distance_from_calgary_km").isNull()
    return locations.where(lacking).select("location_id", "city_name")


def enrich_distances(locations: DataFrame, geocodes: DataFrame, routes: DataFrame) -> DataFrame:
    """Locations with both hub distances, set only when both are known.

    ``locations`` has location_id, city_name and the two distance columns;
    rows that already have both distances keep them.
    """
    todo = distance_worklist(locations).withColumn("query", alias_city(F.col("city_name")))
    found = hub_distances(todo, geocodes, routes)
    both = (F.col("distance_from_edmonton_km").isNotNull()
            & F.col("distance_from_calgary_km").isNotNull())
    found = found.select(
        "location_id",
        F.when(both, F.col("distance_from_edmonton_km")).alias("_edm"),
        F.when(both, F.col("distance_from_calgary_km")).alias("_cal"))
    had = (F.col("distance_from_edmonton_km").isNotNull()
           & F.col("distance_from_calgary_km").isNotNull())
    out = locations.join(found, "location_id", "left")
    return out.select(
        "location_id", "city_name",
        F.when(had, F.col("distance_from_edmonton_km")).otherwise(F.col("_edm"))
        .alias("distance_from_edmonton_km"),
        F.when(had, F.col("distance_from_calgary_km")).otherwise(F.col("_cal"))
        .alias("distance_from_calgary_km"))


def distance_gaps(locations: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Locations without both hub distances, and whether geocoding or routing failed."""
    found = (pick_geocode(geocodes).where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
             .select(place_key(F.col("query")).alias("_key")).distinct().withColumn("_found", F.lit(True)))
    lacking = F.col("distance_from_edmonton_km").isNull() | F.col("distance_from_calgary_km").isNull()
    reason = F.when(F.col("_found"), F.lit("routing failed")).otherwise(F.lit("could not geocode"))
    return (locations.where(lacking).withColumn("query", alias_city(F.col("city_name")))
            .join(found, place_key(F.col("query")) == F.col("_key"), "left")
            .select("location_id", "city_name", "query", reason.alias("reason")))


def latest_observations(observations: DataFrame) -> DataFrame:
    """One observation per (place key, date): the latest fetch."""
    return (observations.groupBy(place_key(F.col("city_name")).alias("_qkey"), "weather_date")
            .agg(F.max_by(F.struct("temperature_c", "weather_code"), F.col("fetched_at")).alias("o"))
            .select("_qkey", "weather_date", F.col("o.temperature_c").alias("temperature_c"),
                    F.col("o.weather_code").alias("weather_code")))


def sale_days(status_facts: DataFrame) -> DataFrame:
    """Distinct (location_id, sold_date) of fact rows with a sale date."""
    return (status_facts.where(F.col("sold_date").isNotNull())
            .select("location_id", F.col("sold_date").alias("weather_date")).distinct())


def weather_to_look_up(pairs: DataFrame, locations: DataFrame, history: DataFrame) -> DataFrame:
    """The sale days of ``pairs`` for which ``history`` has no row of that location label and date.

    Labels match ignoring case and surrounding white space. What the stored row
    says doesn't matter, so a day without a measurement isn't asked for again.
    """
    def label(name: str):
        return F.upper(strip(F.col(name)))

    held = history.select(label("city_name").alias("_label"), "weather_date").distinct()
    named = pairs.join(locations.select("location_id", "city_name"), "location_id").withColumn("_label", label("city_name"))
    return (named.join(held, ["_label", "weather_date"], "left_anti")
            .select("location_id", "weather_date", "city_name", alias_city_weather(F.col("city_name")).alias("query")))


def weather_for_sales(pairs: DataFrame, locations: DataFrame, observations: DataFrame) -> DataFrame:
    """Observation of each (location, sale day) pair through the weather aliases."""
    named = (pairs.join(locations.select("location_id", "city_name"), "location_id")
             .withColumn("query", alias_city_weather(F.col("city_name")))
             .withColumn("_qkey", place_key(F.col("query"))))
    return named.join(latest_observations(observations), ["_qkey", "weather_date"], "left").drop("_qkey")


def upsert_weather_labels(existing: DataFrame | None, codes: DataFrame) -> DataFrame:
    """Weather label dimension with labels of ``codes`` added after the current maximum id."""
    spark = codes.sparkSession
    if existing is None:
        existing = spark.createDataFrame([], "condition_id int, condition_label string")
    labels = codes.select(decode_weather_code(F.col("weather_code")).alias("condition_label")).distinct()
    fresh = labels.join(existing, "condition_label", "left_anti")
    top = existing.agg(F.max("condition_id")).first()[0] or 0
    # At most one row per label of the fixed code list, so one ordered window is small.
    added = (fresh.withColumn("condition_id", (F.lit(top) + F.row_number().over(
        Window.orderBy("condition_label"))).cast("int"))
             .select("condition_id", "condition_label"))
    return existing.select("condition_id", "condition_label").unionByName(added)


def merge_weather(current: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """Upsert on (location_id, weather_date): fresh rows win, others stay."""
    if current is None:
        return fresh
    kept = current.join(fresh.select("location_id", "weather_date"),
                        ["location_id", "weather_date"], "left_anti")
    return kept.select(*fresh.columns).unionByName(fresh)
