"""Contact directory of the links and e-mail addresses in roster accounts' bios.

Bios are read from the raw landed payloads because the loads' text cleaning removes slashes and
blanks out ``@``.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorloom.functions import html, text
from creatorloom.functions.expressions import evaluate_once
from creatorloom.functions.payloads import parse_json_object
from creatorloom.operators.rows import latest_per_key, union_all
from creatorloom.plans.discovery.roster import unpivot_accounts, prefilter_by_roster
from creatorloom.plans.platforms import tiktok
from creatorloom.session import JobPool
from creatorloom.sources import inputs
from creatorloom.sources.tables import Table
from creatorloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

AREA = "contact_directory"
CONTACTS = Table(
    AREA,
    "contacts",
    "platform string, handle string, contact string, kind string, seen_at timestamp",
)
COVERAGE = Table(
    AREA, "coverage", "platform string, with_contact bigint, without_contact bigint"
)

# Candidate tokens are stripped of trailing punctuation, then matched as links or e-mail addresses.
CANDIDATE_PATTERN = rf"[{text.WORD_CHARACTERS}\-.~:/?#@&=%+]+"
TRAILING_PUNCTUATION = ".:?"
LINK_PATTERN = r"(?i)^(?:https?://|www\.)."
_DOMAIN_LABEL_PATTERN = rf"[{text.WORD_CHARACTERS}\-]++"
EMAIL_PATTERN = rf"^[{text.WORD_CHARACTERS}.%+\-]++@{_DOMAIN_LABEL_PATTERN}(?:\.{_DOMAIN_LABEL_PATTERN})++\z"

_ACCOUNT_KEY = ["platform", "handle"]


def extract_raw_bio(platform: str) -> Column:
    """Extract the raw bio from the platform's profile payload, or null if it has none."""
    if platform == "tiktok":
        return html.inner_text(html.select_first(html.to_fragment("html"), tiktok.BIO))
    if platform == "instagram":
        payload = parse_json_object(
            "body", "business_discovery: struct<biography: string>"
        )
        return payload["business_discovery"]["biography"]
    if platform == "youtube":
        payload = parse_json_object(
            "body", "items: array<struct<snippet: struct<description: string>>>"
        )
        return F.get(payload["items"], 0)["snippet"]["description"]
    return parse_json_object("body", "description: string")["description"]


def read_latest_bios(
    spark: SparkSession, data_dir: str, roster: DataFrame
) -> DataFrame:
    """Read the latest non-null ``bio`` for each roster account, even if it is empty."""

    def read_platform_bios(platform: str) -> DataFrame:
        responses = (
            inputs.PROFILE_SOURCES[platform]
            .read(spark, data_dir)
            .filter(inputs.IS_HTTP_OK)
        )
        return prefilter_by_roster(responses, roster, platform).select(
            F.lit(platform).alias("platform"),
            text.normalised("requested_handle").alias("handle"),
            *inputs.FETCH_ORDER,
            evaluate_once(extract_raw_bio(platform)).alias("bio"),
        )

    with JobPool(spark) as pool:
        bios = union_all(pool.map(read_platform_bios, inputs.PROFILE_SOURCES)).filter(
            "bio IS NOT NULL"
        )
    latest = latest_per_key(bios, _ACCOUNT_KEY, inputs.FETCH_ORDER)
    return latest.join(unpivot_accounts(roster).distinct(), _ACCOUNT_KEY)


def extract_contacts(bios: DataFrame) -> DataFrame:
    """Extract distinct links (case preserved) and lowercased e-mail addresses from each ``bio``."""

    def classify_candidate(candidate: Column) -> Column:
        def to_contact_struct(contact: Column, kind: str) -> Column:
            return F.struct(contact.alias("contact"), F.lit(kind).alias("kind"))

        link = F.when(
            candidate.rlike(LINK_PATTERN), to_contact_struct(candidate, "link")
        )
        return link.when(
            candidate.rlike(EMAIL_PATTERN),
            to_contact_struct(F.lower(candidate), "email"),
        )

    tokens = F.regexp_extract_all("bio", F.lit(CANDIDATE_PATTERN), 0)
    candidates = F.transform(
        tokens, lambda token: F.rtrim(token, F.lit(TRAILING_PUNCTUATION))
    )
    contacts = F.array_distinct(
        F.array_compact(F.transform(candidates, classify_candidate))
    )
    return bios.select(
        *_ACCOUNT_KEY, F.inline(contacts), F.col("fetched_at").alias("seen_at")
    )


def publish_directory(output: Warehouse, data_dir: str, roster: DataFrame) -> None:
    """Replace the contact directory and its per-platform coverage counts in one commit."""
    with output.transaction(AREA) as transaction:
        transaction.replace(
            CONTACTS, extract_contacts(read_latest_bios(output.spark, data_dir, roster))
        )
        accounts_and_contacts = union_all(
            [unpivot_accounts(roster), transaction.read(CONTACTS)]
        )
        coverage = (
            accounts_and_contacts.groupBy(_ACCOUNT_KEY)
            .agg(F.count("contact").alias("contacts"))
            .groupBy("platform")
            .agg(
                F.expr("count_if(contacts > 0) AS with_contact"),
                F.expr("count_if(contacts = 0) AS without_contact"),
            )
        )
        transaction.replace(COVERAGE, coverage)
    for row in transaction.read(COVERAGE).collect():
        log.info("%s: %d roster accounts show a contact, %d don't", *row)


def creator_contact_directory(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the links and e-mail addresses in the current bios of roster accounts."""
    output = Warehouse(spark, warehouse_dir)
    publish_directory(output, data_dir, inputs.ROSTER.read(spark, data_dir))
    return output.read(CONTACTS)
