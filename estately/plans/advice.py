"""Advice jobs: valuation and recommendation prompts, and their batch completion.

The registered jobs complete through ``DryRunClient``, which calls no model;
pass a real client factory to ``complete`` to send the prompts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estately import functions as EF
from estately import schema as S
from estately.operators import advice as AD
from estately.operators import clean as C
from estately.operators import model as M
from estately.operators import search as SR
from estately.plans import models as PM
from estately.plans.common import distinct_by, load
from estately.session import new_run_dir
from estately.sources.tables import read_table, write_table

NO_DATA_MESSAGE = "No data to analyze."
NO_MATCH_MESSAGE = "No listings match this search yet; try widening the criteria."


def _recommendation_sql() -> str:
    from estately.plans.listings import CLEAN_EXPRS
    from estately.plans.search import _ON, _REQ
    cols = S.LISTING_COLUMNS
    keys = """lower(trim(property_purpose, ' ')) AS p, lower(trim(locality, ' ')) AS l,
    lower(trim(house_type, ' ')) AS h, bhk::BIGINT AS b, property_age::BIGINT AS a"""
    order = ", ".join(f"x.{c} ASC NULLS FIRST" for c in cols)
    lines = ", ".join(f"'{c}: ' || coalesce(({CLEAN_EXPRS[c].replace(c, 'm.' + c)})::VARCHAR, 'None')"
                      for c in cols if c not in S.CONTACT_COLUMNS)
    head = AD.RECOMMENDATION_HEAD.replace("'", "''").replace("\n", "' || chr(10) || '")
    ask = AD.RECOMMENDATION_ASK.replace("'", "''").replace("\n", "' || chr(10) || '")
    return f"""WITH r AS ({_REQ}),
x AS (SELECT *, {keys} FROM listings),
m AS (SELECT r.request_id, x.*,
             row_number() OVER (PARTITION BY r.request_id ORDER BY {order}) AS rnk
      FROM r JOIN x ON {_ON}),
d AS (SELECT m.request_id, m.rnk, concat_ws(chr(10), {lines}) AS description
      FROM m WHERE m.rnk <= 10),
g AS (SELECT request_id, count(*) AS n,
             string_agg('Listing ' || rnk::VARCHAR || ':' || chr(10) || description,
                        chr(10) || chr(10) ORDER BY rnk) AS body
      FROM d GROUP BY request_id)
SELECT q.request_id, coalesce(g.n, 0)::INTEGER AS listings_in_prompt,
       CASE WHEN g.n > 0 THEN '{head}' || g.body || '{ask}' END AS prompt
FROM (SELECT DISTINCT request_id FROM search_requests) AS q LEFT JOIN g USING (request_id)"""


RECOMMENDATION_PROMPTS_SQL = _recommendation_sql()


def valued_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valued request, a prompt with its fields and predicted value asking about price."""
    cleaned = PM._cleaned(spark, data_dir)
    requests = distinct_by(load(spark, data_dir, "valuation_requests"), "request_id")
    parts = []
    for spec, mode in ((M.SALE, "sale"), (M.RENT, "rent")):
        model, _ = PM.train(cleaned, spec)
        v = PM.value_requests(model, requests, spec)
        amount = EF.round_money("predicted") if spec is M.SALE else F.col("rounded")
        parts.append(v.select("request_id", F.lit(mode).alias("mode"),
                              AD.valuation_prompt(F.col("fields"), amount, F.lit(mode))
                              .alias("prompt")))
    return parts[0].unionByName(parts[1])


def valuation_advice(spark: SparkSession, data_dir: str,
                     client_factory: AD.ClientFactory = AD.dry_run_client) -> DataFrame:
    """Advice on raising each valued property's price, with the reply or the error."""
    prompts = valued_prompts(spark, data_dir)
    return AD.complete(prompts, "prompt", client_factory, **AD.VALUATION_PARAMS).select(
        "request_id", "mode", "prompt", "response", "error")


def described_listings(listings: DataFrame) -> DataFrame:
    """Listings with a 'column: value' description of their cleaned, contact-free fields."""
    cols = [c for c in S.LISTING_COLUMNS
            if c in listings.columns and c not in S.CONTACT_COLUMNS]
    lines = [F.concat(F.lit(f"{c}: "), EF.value_text(C.cleaned_column(listings, c)))
             for c in cols]
    return listings.withColumn("description", F.concat_ws("\n", *lines))


def _kept(df: DataFrame, name: str) -> DataFrame:
    """``df``, written once and read back: later steps know its size and don't compute it anew."""
    folder = new_run_dir(df.sparkSession, name)
    write_table(df, folder)
    return read_table(df.sparkSession, folder, schema=df.schema)


def _asked_prompts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The search requests with ``first_id``, the least id that asks the same, and the prompts
    of these first requests.

    The ids on a shortlist are found on narrow rows (id and search keys); only the rows of
    these ids are then read whole, ranked by all columns and described. The ids are few beside
    the listings, and written first, so the listings need no shuffle to be compared with them.
    """
    requests = _kept(SR.with_first_request(
        distinct_by(load(spark, data_dir, "search_requests"), "request_id")), "asked-requests")
    asked = requests.filter(F.col("request_id") == F.col("first_id")).drop("first_id")
    listings = load(spark, data_dir, "listings")
    order = listings.columns
    ids = _kept(SR.shortlist(listings, asked, n=10)
                .select(F.col("property_id").alias("_id")).distinct(), "shortlisted-ids")
    whole = listings.join(ids, F.col("property_id").eqNullSafe(F.col("_id")), "left_semi")
    shortlisted = SR.shortlist(described_listings(whole), asked, n=10, order_by=order,
                               listing_cols=("description",))
    return requests, AD.recommendation_prompts(asked, shortlisted)


def _for_all(requests: DataFrame, first: DataFrame) -> DataFrame:
    """The rows of first requests for every request that asks the same."""
    return (requests.select("request_id", "first_id")
            .join(first.withColumnRenamed("request_id", "first_id"), "first_id")
            .drop("first_id"))


def shortlist_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search request, a prompt presenting its shortlisted listings without contacts.

    Matches rank by property id, ties between rows of one id by their other
    columns in table order, so equal inputs give equal prompts. Requests that
    ask the same share one prompt.
    """
    return _for_all(*_asked_prompts(spark, data_dir))


def _completed(spark: SparkSession, data_dir: str, client_factory: AD.ClientFactory) -> DataFrame:
    """``shortlist_prompts`` with replies, which are fetched before the requests share them."""
    requests, prompts = _asked_prompts(spark, data_dir)
    return _for_all(requests, AD.complete(_kept(prompts, "prompts"), "prompt", client_factory))


def completed_prompts(spark: SparkSession, data_dir: str,
                      client_factory: AD.ClientFactory = AD.dry_run_client) -> DataFrame:
    """Every recommendation prompt sent to the client, with stripped reply and error."""
    return _completed(spark, data_dir, client_factory).filter(F.col("prompt").isNotNull()).select(
        "request_id", "prompt", "response", "error")


def recommendations(spark: SparkSession, data_dir: str,
                    client_factory: AD.ClientFactory = AD.dry_run_client) -> DataFrame:
    """For each search request, a recommendation among its shortlist, or a fixed message."""
    return _completed(spark, data_dir, client_factory).select(
        "request_id", "listings_in_prompt",
        F.when(F.col("listings_in_prompt") == 0, F.lit(NO_MATCH_MESSAGE))
        .otherwise(F.col("response")).alias("response"), "error")


def answered_after_outage(spark: SparkSession, data_dir: str, store: str | None = None
                          ) -> DataFrame:
    """Recommendations for all search requests from two runs over one reply store.

    In the first run some calls fail, as in a partial outage of the model; the second sends
    only those again. ``calls`` is the number of times each request's prompt was sent.
    """
    store = store or new_run_dir(spark, "replies")
    requests, prompts = _asked_prompts(spark, data_dir)
    prompts = _kept(prompts, "prompts")
    for client in (lambda: AD.DigestClient(failing="0"), AD.DigestClient):
        done = AD.complete(prompts, "prompt", client, store=store)
    reply = F.when(F.col("prompt").isNull(), NO_DATA_MESSAGE).otherwise(F.col("response"))
    return _for_all(requests, done.select("request_id", "prompt", reply.alias("reply"), "calls"))
