"""Extract annual download links from publishers' index pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    explode_outer,
    format_string,
    lit,
    transform,
)

from spendlens.distributed.ordering import with_row_number
from spendlens.functions.markup import extract_hrefs, decode_entities, named_entity_map
from spendlens.functions.text import null_if_empty, slugify
from spendlens.functions.urls import extract_query_parameter, resolve_url, split_url

REPORT_TYPE = "totalSpend"


def extract_download_links(
    pages: DataFrame, href_substring: str = f"type={REPORT_TYPE}"
) -> DataFrame:
    """Return each distinct link whose href contains `href_substring`, as an absolute `source_url` with its `page_count`."""
    hrefs = transform(
        extract_hrefs("html"), lambda href: decode_entities(href, col("entities"))
    )
    return (
        pages.withColumn("entities", named_entity_map(pages.sparkSession))
        .select("page_id", split_url("base_url").alias("base"), hrefs.alias("hrefs"))
        .select("page_id", "base", explode_outer("hrefs").alias("href"))
        .filter(col("href").contains(href_substring))
        .withColumn("link", split_url("href"))
        .select("page_id", resolve_url("base", "link").alias("source_url"))
        .groupBy("source_url")
        .agg(count_distinct("page_id").alias("page_count"))
    )


def _file_name_part(parameter: str, default: Column) -> Column:
    return coalesce(
        null_if_empty(
            slugify(coalesce(extract_query_parameter("source_url", parameter), default))
        ),
        lit("unknown"),
    )


def build_link_manifest(links: DataFrame) -> DataFrame:
    """Number distinct links in descending URL order and derive `source_file` from each link's report type and year."""
    report_type = _file_name_part("type", lit(REPORT_TYPE))
    year = _file_name_part("year", format_string("file_%02d", "link_no"))
    numbered = with_row_number(
        links.select("source_url"), [], [desc("source_url")], "link_no"
    )
    return numbered.withColumn(
        "source_file", format_string("annual_%s_%s.csv", report_type, year)
    )
