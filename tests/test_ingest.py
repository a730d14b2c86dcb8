"""Ingestion: conforming, duplicates, ids that never collide, replays that append nothing."""

from __future__ import annotations

import datetime
import random
import re

from pyspark.sql import functions as F

from estately.operators import ingest as I
from estately.operators import listing_store as LS
from estately.plans.common import whole_rows_by
from helpers import listing, listings_df

SUB_COLS = [
    ("submission_id", "long"), ("submitted_at", "timestamp"), ("city", "string"),
    ("locality", "string"), ("property_purpose", "string"), ("house_type", "string"),
    ("bhk", "int"), ("square_feet", "int"), ("cost_per_sqft", "int"), ("house_floor", "int"),
    ("building_floor", "int"), ("property_age", "int"), ("facing", "string"),
    ("photos", "string"), ("availability_date", "date"), ("furnishing", "string"),
    ("flooring_type", "string"), ("roof_type", "string"), ("property_style", "string"),
    ("sewer_system", "string"), ("security", "array<string>"), ("gym", "boolean"),
    ("swimming_pool", "boolean"), ("convention_hall", "boolean"), ("parking", "string"),
    ("property_condition", "string"), ("bathrooms", "int"), ("balcony", "int"),
    ("water_supply", "string"), ("view", "string"), ("lot_shape", "string"),
    ("nearby_schools", "string"), ("nearby_hospitals", "string"),
    ("nearby_supermarkets", "string"), ("it_hub_present", "boolean"), ("deposit_cost", "int"),
    ("hoa_fees", "double"), ("maintenance_per_sqft", "int"), ("owner_name", "string"),
    ("owner_email", "string"), ("address", "string"), ("pincode", "string"), ("state", "string"),
]
SCHEMA = ", ".join(f"{n} {t}" for n, t in SUB_COLS)
T0 = datetime.datetime(2025, 1, 1, 10, 0, 0)


def sub(i: int, **changes) -> tuple:
    row = {
        "submission_id": i, "submitted_at": T0 + datetime.timedelta(minutes=i),
        "city": "Chennai", "locality": "Adyar", "property_purpose": "Sale",
        "house_type": "Villa", "bhk": 3, "square_feet": 1500 + i, "cost_per_sqft": 9000,
        "house_floor": 1, "building_floor": 2, "property_age": 4, "facing": "North",
        "photos": "yes", "availability_date": datetime.date(2025, 5, 1), "furnishing": "Full",
        "flooring_type": "Marble", "roof_type": "Concrete", "property_style": "Modern",
        "sewer_system": "Public", "security": ["CCTV", "Gated Community"], "gym": True,
        "swimming_pool": False, "convention_hall": False, "parking": "Car",
        "property_condition": "vacant", "bathrooms": 2, "balcony": 1, "water_supply": "Both",
        "view": "Sea View", "lot_shape": "Square", "nearby_schools": " 2",
        "nearby_hospitals": "two", "nearby_supermarkets": "", "it_hub_present": False,
        "deposit_cost": 50000, "hoa_fees": 1000.0, "maintenance_per_sqft": 2,
        "owner_name": "Owner", "owner_email": f"o{i}@example.com",
        "address": f"{i} Main Road", "pincode": "600 020", "state": "Tamil Nadu",
    }
    row.update(changes)
    return tuple(row[n] for n, _ in SUB_COLS)


def test_conform_maps_form_values(spark):
    df = spark.createDataFrame([sub(1), sub(2, property_purpose="Rent", security=[],
                                            it_hub_present=True, pincode=" 600020")], SCHEMA)
    got = {r.submission_id: r for r in I.conform_submissions(df).collect()}
    a, b = got[1], got[2]
    assert (a.property_purpose, a.owner_price_per_sqft, a.gym, a.it_hub_present) == \
        ("buy", 9000, "yes", "none")
    assert a.security == "cctv, gated community" and a.nearby_schools == 2
    assert a.nearby_hospitals is None and a.nearby_supermarkets is None and a.pincode is None
    assert a.property_id is None and a.owner_phone is None and a.city == "chennai"
    assert (b.property_purpose, b.owner_price_per_sqft, b.security, b.it_hub_present,
            b.pincode) == ("rent", None, "none", "yes", 600020)


def test_duplicates_against_store_and_batch(spark):
    stored = listings_df(spark, [listing(property_id="PROP-B", property_purpose="buy",
                                         locality="adyar", house_type="villa", bhk=3,
                                         square_feet=1501, address="1 main road",
                                         owner_email="o1@example.com"),
                                 listing(property_id="PROP-A", property_purpose="Buy ",
                                         locality="ADYAR", house_type="villa", bhk=3,
                                         square_feet=1501, address=" 1 Main Road",
                                         owner_email="O1@example.com")])
    subs = spark.createDataFrame([
        sub(1),
        sub(2), sub(3, square_feet=1502, address="2 MAIN ROAD  ", owner_email="o2@example.com",
                    submitted_at=T0),  # same identity as 2 but earlier
        sub(4, address="", owner_email="o4@example.com"),
        sub(5, square_feet=1504, address="", owner_email="o4@example.com"),
    ], SCHEMA)
    got = {r.submission_id: (r.status, r.matched_property_id, r.first_submission_id)
           for r in I.find_duplicates(subs, stored).collect()}
    assert got[1] == ("stored", "PROP-A", 1)
    assert got[3] == ("new", None, 3) and got[2] == ("repeat", None, 3)
    assert got[4][0] == "new" and got[5] == ("repeat", None, 4)


def test_ids_are_unique_stable_and_avoid_taken(spark):
    new = spark.range(200).select(F.col("id").alias("submission_id"),
                                  (F.col("id") * 7).cast("string").alias("content"))
    taken = spark.createDataFrame([("prop-0a",), ("PROP-1F",)], "property_id string")
    a = {r.submission_id: r.property_id for r in I.assign_ids(new, taken, width=2).collect()}
    b = {r.submission_id: r.property_id
         for r in I.assign_ids(new.repartition(7), taken, width=2).collect()}
    assert a == b and len(set(a.values())) == 200
    assert not {"PROP-0A", "PROP-1F"} & set(a.values())
    assert all(len(v) == 7 and v == v.upper() for v in a.values())


def test_ids_fail_when_space_is_too_small(spark):
    import pytest
    new = spark.range(20).select(F.col("id").alias("submission_id"))
    with pytest.raises(ValueError):
        I.assign_ids(new.withColumn("c", F.col("submission_id")), spark.createDataFrame(
            [], "property_id string"), width=1)


def test_ingest_then_replay_appends_nothing(spark, work_dir):
    LS.create_store(spark, work_dir, listings_df(spark, [listing(property_id="PROP-X")]))
    ok = {"nearby_hospitals": "1", "pincode": "600020"}
    subs = spark.createDataFrame([sub(1, **ok), sub(2, **ok), sub(3, bhk=9, **ok),
                                  sub(4, address="2 main road", square_feet=1502,
                                      owner_email="o2@example.com", **ok)], SCHEMA)
    first = {r.submission_id: r for r in LS.ingest_batch(spark, subs, work_dir, 0).collect()}
    assert first[1].status == "accepted" and first[1].reasons == []
    assert first[3].status == "invalid" and first[3].reasons == ["bhk"]
    assert first[4].status == "duplicate" and first[4].reasons == ["repeat"]
    assert first[1].property_id.startswith("PROP-") and first[4].property_id is None
    size = LS.read_store(spark, work_dir).count()
    assert size == 1 + 2
    again = {r.submission_id: r.status for r in LS.ingest_batch(spark, subs, work_dir, 1)
             .collect()}
    assert again[1] == "duplicate" and again[2] == "duplicate"
    assert LS.read_store(spark, work_dir).count() == size
    rerun = {r.submission_id: r.property_id for r in LS.ingest_batch(spark, subs, work_dir, 0)
             .collect()}
    assert rerun == {k: v.property_id for k, v in first.items()}
    assert LS.read_store(spark, work_dir).count() == size
    rejects = LS.read_rejects(spark, work_dir, subs.schema).select("submission_id", "reasons").collect()
    assert {r.submission_id for r in rejects} >= {3, 4}


def test_append_keeps_both_sides(spark):
    stored = listings_df(spark, [listing(), listing()])
    conformed = I.conform_submissions(spark.createDataFrame([sub(1)], SCHEMA))
    out = I.append_listings(stored, conformed)
    assert out.count() == 3 and out.columns[-2:] == ["submission_id", "submitted_at"]
    assert dict(out.dtypes)["gym"] == "string"


def test_ids_when_parts_of_the_id_space_are_full(spark):
    """Copies of one content, parts without room, and a space that fills to the last id."""
    rng = random.Random(2)
    ids = [f"PROP-{k:03X}" for k in range(4096)]
    full = [i for i in ids if i[5] in "0123456789A"]
    taken = full + rng.sample(sorted(set(ids) - set(full)), 800)
    new = spark.createDataFrame([(k, "same" if k % 3 else f"content {k}")
                                 for k in range(4096 - len(taken))], "submission_id long, x string")
    df = spark.createDataFrame([(i.lower(),) for i in taken], "property_id string")
    for n in (20, new.count()):
        got = [I.assign_ids(new.limit(n).repartition(p), df, width=3).collect() for p in (1, 5)]
        assert sorted(got[0]) == sorted(got[1]) and len(got[0]) == n
        given = {r.property_id for r in got[0]}
        assert len(given) == n and given <= set(ids) - set(taken)


def test_a_batch_reads_only_the_folders_of_its_identities(spark, work_dir):
    ok = {"nearby_hospitals": "1", "pincode": "600020"}
    LS.create_store(spark, work_dir, listings_df(spark, [
        listing(property_id=f"PROP-{k:010X}", address=f"{k} Main Road") for k in range(300)]))
    subs = spark.createDataFrame([sub(1, **ok)], SCHEMA)
    known = LS.known_identities(spark, subs, work_dir, 0)
    assert known.count() < 60  # a sixteenth is expected
    scan = known._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*bucket", scan)
    LS.ingest_batch(spark, subs, work_dir, 0)
    again = LS.ingest_batch(spark, spark.createDataFrame([sub(2, **ok), sub(3, **{
        **ok, "square_feet": 1501, "address": "1 MAIN ROAD ", "owner_email": "O1@example.com"})], SCHEMA),
        work_dir, 1)
    assert {r.submission_id: r.reasons for r in again.collect()} == {2: [], 3: ["repeat"]}


def test_batch_is_computed_once(spark, work_dir):
    computed = spark.sparkContext.accumulator(0)

    def counted(rows):
        for row in rows:
            computed.add(1)
            yield row

    LS.create_store(spark, work_dir, listings_df(spark, [listing(property_id="PROP-1")]))
    subs = spark.createDataFrame([sub(i) for i in range(5)], SCHEMA)
    subs = spark.createDataFrame(subs.rdd.mapPartitions(counted), subs.schema)
    limit = spark.conf.get("spark.sql.codegen.hugeMethodLimit")
    assert LS.ingest_batch(spark, subs, work_dir, 0).count() == 5
    assert computed.value == 5
    assert spark.conf.get("spark.sql.codegen.hugeMethodLimit") == limit


def test_whole_rows_keep_one_copy_and_all_columns(spark):
    subs = spark.createDataFrame([sub(1), sub(1), sub(2, view=None, security=[])], SCHEMA)
    got = whole_rows_by(subs, "submission_id")
    assert got.columns == subs.columns
    assert sorted(got.collect()) == sorted(subs.distinct().collect())
