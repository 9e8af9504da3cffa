"""Resolve the public name, workspace connection and SQL warehouse requested by each launch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import names, urls
from vitrine.functions.arrays import evaluate_once
from vitrine.functions.globs import glob_to_regex
from vitrine.functions.text import lower, null_if_empty
from vitrine.operators.skew import join_lookup, materialize_for_broadcast

WAREHOUSE_COLUMNS = ("warehouse_id", "name", "hostname", "http_path", "serverless")


def with_public_name(launches: DataFrame) -> DataFrame:
    """Add the resolved ``name`` and public ``url``, or a validation ``error`` if the name is rejected.

    The requested name is the subdomain, falling back to the app name and then to a name derived from
    the run ID. Secret apps get a name but no public URL.
    """
    fallback = F.concat(F.lit("run-"), F.col("run_id").cast("string"))
    requested = F.coalesce(
        null_if_empty(F.col("subdomain")), null_if_empty(F.col("app_name")), fallback
    )
    url = F.concat(
        F.lit("https://"),
        "name",
        F.lit("."),
        urls.strip_scheme_and_slashes(F.col("app_host")),
    )
    return (
        launches.withColumn(
            "error", names.name_validation_error(requested, F.col("is_sso"))
        )
        .withColumn(
            "name",
            F.when(
                F.col("error").isNull(),
                names.resolve_app_name(requested, F.col("is_sso")),
            ),
        )
        .withColumn("url", F.when(~F.col("is_secret").eqNullSafe(True), url))
    )


def find_address_conflicts(launches: DataFrame) -> DataFrame:
    """Return public addresses claimed by two or more users. Hostnames and emails are case-insensitive."""
    claims = with_public_name(launches).select(
        evaluate_once(lower(F.col("url"))).alias("address"),
        lower(F.col("user_email")).alias("user"),
        "run_id",
        "started_at",
    )
    return (
        claims.filter(F.col("address").isNotNull())
        .groupBy("address")
        .agg(
            F.count_distinct("user").alias("n_users"),
            F.count("*").alias("n_launches"),
            F.min(F.struct("started_at", "run_id"))["run_id"].alias("first_run_id"),
            F.max("started_at").alias("last_started_at"),
        )
        .filter(F.col("n_users") >= 2)
    )


def with_warehouse(launches: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Add the first warehouse in the workspace's listing whose name matches ``warehouse_glob``.

    Matching is case-insensitive and serverless-only unless the launch overrides those defaults;
    warehouses of unknown type are eligible. Requests are deduplicated across launches so each is
    matched once, and its regex is built before the join with the listing.
    """
    ignore_case = F.coalesce("ignore_case", F.lit(True))
    request_cols = {
        "_glob": F.when(ignore_case, lower(F.col("warehouse_glob"))).otherwise(
            F.col("warehouse_glob")
        ),
        "_ignore_case": ignore_case,
        "_serverless_only": F.coalesce("serverless_only", F.lit(True)),
    }
    join_keys = ["workspace_id", *request_cols]
    requests = launches.withColumns(request_cols)
    patterns = (
        requests.select(*join_keys)
        .distinct()
        .withColumn("_pattern", evaluate_once(glob_to_regex(F.col("_glob"))))
    )
    listing = warehouses.withColumn("_lower_name", lower(F.col("name")))

    is_eligible = ~F.col("_serverless_only") | F.coalesce("serverless", F.lit(True))
    name = F.when(F.col("_ignore_case"), F.col("_lower_name")).otherwise(F.col("name"))
    matches = (
        join_lookup(patterns, listing, ["workspace_id"], salt_by=["_glob"])
        .filter(is_eligible & F.rlike(name, F.col("_pattern")))
        .groupBy(*join_keys)
        .agg(F.min(F.struct("list_pos", *WAREHOUSE_COLUMNS)).alias("first"))
        .select(
            *join_keys,
            *(F.col("first")[field].alias(field) for field in WAREHOUSE_COLUMNS),
        )
    )
    return join_lookup(
        requests,
        materialize_for_broadcast(matches),
        join_keys,
        salt_by=["run_id"],
        how="left",
    ).drop(*request_cols)


def connection_settings(launches: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Return each launch's SQL connection settings and the first ``error`` that prevents connecting, if any.

    A launch that specifies no warehouse defaults to the first eligible one.
    """
    error = (
        F.when(F.col("server_hostname").isNull(), "no_host")
        .when(F.col("warehouse_id").isNull(), "no_warehouse")
        .when(F.col("http_path").isNull(), "no_path")
    )
    return (
        with_warehouse(launches.fillna({"warehouse_glob": "*"}), warehouses)
        .withColumn("host_url", urls.ensure_scheme(F.col("workspace_url")))
        .withColumn("server_hostname", urls.host(F.col("host_url")))
        .select(
            "run_id", "host_url", "server_hostname", "http_path", error.alias("error")
        )
    )
