"""Duplicate detection, id assignment and appends of listings."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estately import functions as EF
from estately import schema as S


def grouped_by_content(df: DataFrame, key: str = "property_id", keep: tuple[str, ...] = ()
                       ) -> DataFrame:
    """One row per group of rows equal in every column but ``key`` (NULL equal to NULL).

    Columns: ``content``, a digest of what the rows share, their least ``key``, the
    ``other_ids``, the number of ``copies`` and the shared columns named in ``keep``. Only the
    digest is shuffled, and copies are combined per partition before it.
    """
    # adding 0 turns -0.0 into 0.0, which are equal but have different texts
    values = [F.col(c) + F.lit(0.0) if isinstance(df.schema[c].dataType, T.DoubleType) else F.col(c)
              for c in df.columns if c != key]
    content = F.sha2(F.to_json(F.struct(*[v.alias(f"c{i}") for i, v in enumerate(values)])), 256)
    g = df.groupBy(content.alias("content")).agg(
        F.min(key).alias(key),
        F.array_sort(F.collect_set(key)).alias("_ids"),
        F.count(F.lit(1)).alias("copies"),
        *[F.first(c).alias(c) for c in keep],
    )
    return g.select("content", key, F.array_remove("_ids", F.col(key)).alias("other_ids"),
                    "copies", *keep)


def dedupe_listings(df: DataFrame, key: str = "property_id") -> DataFrame:
    """Collapse rows equal in every column but ``key``: ``key``, ``other_ids``, ``copies``."""
    return grouped_by_content(df, key).drop("content")


def conform_submissions(subs: DataFrame) -> DataFrame:
    """Map raw entry-form posts onto cleaned listing columns and vocabulary.

    Text is trimmed of spaces and lower-cased with '' as NULL; 'sale' becomes
    'buy'; flags become 'yes'/'no' (an IT hub 'yes'/'none'); the security
    selections are joined in order ('none' when empty); free-text counts and
    pincode are read as integers when they are integers; a sale's asking rate
    becomes its owner price. Fields a form never carries are NULL.
    """
    def text(c: str):
        return EF.clean_text(c)

    def flag(c: str, no: str = "no"):
        return F.when(F.col(c), "yes").when(~F.col(c), no)

    def count(c: str):
        return F.trim(F.col(c)).try_cast("int")

    purpose = text("property_purpose")
    purpose = F.when(purpose == "sale", "buy").otherwise(purpose)
    null_str = F.lit(None).cast("string")
    null_int = F.lit(None).cast("int")
    cols = {
        "property_id": null_str,
        "city": text("city"),
        "locality": text("locality"),
        "property_purpose": purpose,
        "house_type": text("house_type"),
        "bhk": F.col("bhk"),
        "house_floor": F.col("house_floor"),
        "building_floor": F.col("building_floor"),
        "property_age": F.col("property_age"),
        "facing": text("facing"),
        "square_feet": F.col("square_feet"),
        "rent_monthly_cost": null_int,
        "owner_price_per_sqft": F.when(purpose == "buy", F.col("cost_per_sqft")),
        "gov_price_per_sqft": null_int,
        "security": F.when(F.size("security") == 0, "none").otherwise(
            F.lower(EF.join_choices("security"))),
        "gym": flag("gym"),
        "convention_hall": flag("convention_hall"),
        "parking": text("parking"),
        "water_supply": text("water_supply"),
        "bathrooms": F.col("bathrooms"),
        "balcony": F.col("balcony"),
        "availability_date": F.col("availability_date"),
        "deposit_cost": F.col("deposit_cost"),
        "furnishing": text("furnishing"),
        "hoa_fees": F.col("hoa_fees"),
        "flooring_type": text("flooring_type"),
        "roof_type": text("roof_type"),
        "property_style": text("property_style"),
        "view": text("view"),
        "nearby_schools": count("nearby_schools"),
        "nearby_hospitals": count("nearby_hospitals"),
        "nearby_supermarkets": count("nearby_supermarkets"),
        "it_hub_present": flag("it_hub_present", "none"),
        "swimming_pool": flag("swimming_pool"),
        "lot_shape": text("lot_shape"),
        "sewer_system": text("sewer_system"),
        "address": text("address"),
        "owner_name": text("owner_name"),
        "owner_email": text("owner_email"),
        "owner_phone": null_str,
        "pincode": count("pincode"),
        "state": text("state"),
        "photos": text("photos"),
    }
    return subs.select("submission_id", "submitted_at",
                       *[cols[c].cast(t).alias(c) for c, t in S.LISTING_FIELDS])


def identity(df: DataFrame) -> list:
    """The identity columns of a listing or submission, normalised for comparison.

    Text is trimmed and lower-cased with '' as NULL, and the form's 'sale' is
    read as 'buy'; compare them NULL-safely.
    """
    out = []
    for c in S.IDENTITY_COLUMNS:
        if isinstance(df.schema[c].dataType, T.StringType):
            v = EF.clean_text(c)
            if c == "property_purpose":
                v = F.when(v == "sale", "buy").otherwise(v)
        else:
            v = F.col(c).cast("long")
        out.append(v.alias(f"id_{c}"))
    return out


def identities(df: DataFrame, submission_id: Column | None = None) -> DataFrame:
    """The ``identity`` digest of each row, beside its ``property_id`` and ``submission_id``.

    Rows with equal identity columns have equal digests, NULL equal to NULL. Without
    ``submission_id`` the rows count as listings that were there from the start.
    """
    return df.select(_identity_digest(df).alias("identity"), "property_id",
                     F.lit(submission_id).cast("long").alias("submission_id"))


def _identity_digest(df: DataFrame) -> Column:
    return F.sha2(F.to_json(F.struct(*identity(df))), 256)


def find_duplicates(subs: DataFrame, listings: DataFrame,
                    order: list[str] = ("submitted_at", "submission_id")) -> DataFrame:
    """Status of each submission: 'stored', 'repeat' (of an earlier one) or 'new'."""
    return find_known(subs, identities(listings), order)


def find_known(subs: DataFrame, known: DataFrame,
               order: list[str] = ("submitted_at", "submission_id")) -> DataFrame:
    """Status of each submission against ``known`` rows, as ``identities`` gives them.

    A submission that matches a listing is 'stored'; one that matches a submission accepted
    before, or an earlier one of this batch, is a 'repeat'. ``order`` ranks submissions; the
    earliest one per identity comes from an aggregation (partial per partition), not a sort of
    each identity's rows.
    """
    s = subs.select(*dict.fromkeys(["submission_id", *order]), _identity_digest(subs).alias("identity"))
    first = s.groupBy("identity").agg(
        F.min_by("submission_id", F.struct(*order)).alias("first_submission_id"))
    # Only known rows whose identity occurs among these submissions matter:
    # the semi-join lets a large store be filtered without being shuffled.
    from_start = F.col("submission_id").isNull()
    known = (known.join(first.select("identity"), "identity", "left_semi").groupBy("identity")
             .agg(F.bool_or(from_start).alias("_stored"),
                  F.min(F.when(from_start, F.col("property_id"))).alias("matched_property_id"),
                  F.min("submission_id").alias("_before")))
    j = s.join(first, "identity").join(known, "identity", "left")
    first_id = F.coalesce("_before", "first_submission_id")
    status = (F.when(F.col("_stored"), "stored")
              .when(F.col("_before").isNotNull() | (first_id != F.col("submission_id")), "repeat")
              .otherwise("new"))
    return j.select("submission_id", status.alias("status"), "matched_property_id",
                    first_id.alias("first_submission_id"))


def append_listings(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Bag union by column name; columns only one side has are NULL on the other."""
    return existing.unionByName(new, allowMissingColumns=True)


def content_hash(df: DataFrame, cols: list[str]) -> Column:
    """SHA-256 hex of a row's values in ``cols``, stable across runs and partitionings."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)


#: Ids that are dealt out together: those that differ in their last digits only.
_INNER_DIGITS = 2


def _deal(rows: DataFrame, taken: DataFrame, key: str, inner: int) -> DataFrame:
    """Give the rows of each ``part`` of the id space the ``slot`` they ask for, or a free one.

    Of rows that want the same slot the one with the least hash gets it; the others take what
    is left in the part, in the order of their hashes. ``slot`` is NULL for rows beyond that.
    """
    wanted, held = F.col("rows"), F.coalesce("held", F.array().cast("array<int>"))
    first = lambda x, i: (~F.get(wanted, i - 1)["slot"].eqNullSafe(x["slot"])
                          & ~F.array_contains(held, x["slot"]))
    free = F.array_except(F.sequence(F.lit(0), F.lit(16 ** inner - 1)),
                          F.concat(held, F.transform("got", lambda x: x["slot"])))
    row = lambda x, slot: F.struct(x["_h"].alias("_h"), x[key].alias(key), slot.alias("slot"))
    return (rows.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("slot", "_h", key))).alias("rows"))
            .join(taken.groupBy("part").agg(F.collect_set("slot").alias("held")), "part", "left")
            .select("part", "rows", held.alias("held"))
            .withColumn("got", F.filter("rows", first))
            .withColumn("free", free)
            .withColumn("rest", F.array_sort(F.transform(
                F.array_except("rows", "got"), lambda x: F.struct(x["_h"].alias("_h"), x[key].alias(key)))))
            .select("part", F.explode(F.concat(
                F.transform("got", lambda x: row(x, x["slot"])),
                F.transform("rest", lambda x, i: row(x, F.get("free", i))))).alias("r"))
            .select("part", "r.*"))


def _least_free(rows: DataFrame, taken: DataFrame, key: str, outer: int, inner: int) -> DataFrame:
    """Match rows and free slots of the whole id space by number, part after part.

    Only sums per part are put in one order, of which there are ``16 ** outer``.
    """
    def numbered(parts: DataFrame, items: str) -> DataFrame:
        ahead = F.sum(F.size(items)).over(Window.orderBy("part")) - F.size(items)
        return (parts.withColumn("ahead", ahead)
                .select("part", "ahead", F.posexplode(items).alias("i", "item"))
                .select("part", "item", (F.col("ahead") + F.col("i")).alias("number")))

    parts = rows.sparkSession.range(16 ** outer).select(
        F.lpad(F.hex("id"), outer, "0").alias("part") if outer else F.lit("").alias("part"))
    free = F.array_except(F.sequence(F.lit(0), F.lit(16 ** inner - 1)),
                          F.coalesce("held", F.array().cast("array<int>")))
    free = parts.join(taken.groupBy("part").agg(F.collect_set("slot").alias("held")), "part", "left") \
        .select("part", free.alias("free"))
    waiting = rows.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("_h", key))).alias("rows"))
    return (numbered(waiting, "rows").select("number", "item.*")
            .join(numbered(free, "free"), "number").select("part", "_h", key, F.col("item").alias("slot")))


def assign_ids(new: DataFrame, taken_ids: DataFrame, key: str = "submission_id",
               content_cols: list[str] | None = None, prefix: str = S.PROPERTY_ID_PREFIX,
               width: int = 6) -> DataFrame:
    """Give each row of ``new`` an id of ``prefix`` plus ``width`` upper-case hex digits.

    A row asks for the id that a hash of its content names, so the same rows get the same ids
    on every run. New rows and ``taken_ids`` (compared case-insensitively) are dealt out by the
    first digits of the id, and collisions are solved inside each such part: the smallest
    hash keeps the id, the others take free ids of the part. Rows that find their part full
    ask once more, elsewhere; what is left then, in an id space that is nearly full, is matched
    with the least free ids. So the number of jobs doesn't depend on the rows.

    Of rows with equal content, all but the one with the least ``key`` are told apart by their
    keys. Fails when fewer ids are free than there are rows.
    """
    from estately.session import small_methods, storage_root
    storage_root(new.sparkSession)  # checkpoints go to the session's shared folder
    inner = min(_INNER_DIGITS, width)
    outer = width - inner
    cols = content_cols or [c for c in new.columns if c != key]
    with small_methods(new.sparkSession):
        rows = new.select(key, content_hash(new, cols).alias("_h")).checkpoint()
    first = rows.groupBy("_h").agg(F.min(key).alias("_first"))
    again = F.sha2(F.concat_ws(":", "_h", F.col(key).cast("string")), 256)
    rows = rows.join(first, "_h").select(
        key, F.when(F.col(key) == F.col("_first"), F.col("_h")).otherwise(again).alias("_h"))

    def place(digits: Column) -> list[Column]:
        return [F.substring(digits, 1, outer).alias("part"),
                F.conv(F.substring(digits, outer + 1, inner), 16, 10).cast("int").alias("slot")]

    taken = F.upper(F.col(taken_ids.columns[0]))
    pattern = f"^{re.escape(prefix.upper())}[0-9A-F]{{{width}}}$"
    taken = (taken_ids.filter(taken.rlike(pattern))
             .select(*place(F.substring(taken, len(prefix) + 1, width))))
    done = []
    for ask in (F.col("_h"), F.sha2(F.concat("_h", F.lit(":elsewhere")), 256)):
        dealt = _deal(rows.select(key, "_h", *place(F.upper(ask))), taken, key, inner).checkpoint()
        done.append(dealt.filter("slot is not null"))
        rows = dealt.filter("slot is null").select("part", key, "_h")
        if rows.isEmpty():
            break
        taken = taken.unionByName(done[-1].select("part", "slot"))
    else:
        n_left, n_free = rows.count(), 16 ** width - taken.distinct().count()
        if n_left > n_free:
            raise ValueError(f"{n_left} rows still need ids but only {n_free} of "
                             f"{prefix}{'X' * width} are free")
        done.append(_least_free(rows, taken, key, outer, inner).checkpoint())
    digits = F.concat("part", F.lpad(F.hex("slot"), inner, "0"))
    return reduce(DataFrame.unionByName, done).select(
        key, F.concat(F.lit(prefix), digits).alias("property_id"))


def submission_statuses(subs: DataFrame, known: DataFrame,
                        order: list[str] = ("submitted_at", "submission_id")) -> DataFrame:
    """Status and reasons of each distinct submission before ids are given.

    ``known`` holds the identities of listings and accepted submissions. A submission is
    'invalid' when a form rule fails (reasons = failed rules); else
    'duplicate' when a listing or an earlier valid submission has the same
    identity (reasons ['stored'] or ['repeat']); else 'accepted'.
    """
    from estately.operators.validate import submission_rules, violations
    checked = subs.withColumn("_violations", violations(submission_rules()))
    valid = checked.filter(F.size("_violations") == 0)
    dup = find_known(valid, known, list(order)).select(
        "submission_id", F.col("status").alias("_dup"))
    j = checked.select("submission_id", "_violations").join(dup, "submission_id", "left")
    status = (F.when(F.size("_violations") > 0, "invalid")
              .when(F.col("_dup").isin("stored", "repeat"), "duplicate")
              .otherwise("accepted"))
    reasons = (F.when(F.size("_violations") > 0, F.col("_violations"))
               .when(F.col("_dup").isin("stored", "repeat"), F.array(F.col("_dup")))
               .otherwise(F.array().cast("array<string>")))
    return j.select("submission_id", status.alias("status"), reasons.alias("reasons"))
