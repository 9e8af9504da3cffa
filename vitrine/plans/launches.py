"""Jobs and reports for app launches: names, URLs, connections and landing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import html, names, urls
from vitrine.functions.arrays import evaluate_once
from vitrine.functions.scripts import rebase_scripts
from vitrine.operators.launches import (
    WAREHOUSE_COLUMNS,
    connection_settings,
    find_address_conflicts,
    with_public_name,
    with_warehouse,
)
from vitrine.operators.skew import repartition_if_small
from vitrine.session import limit_arrow_batch_size
from vitrine.sources.tables import read_table, write_table, write_tables
from vitrine.storage import new_folder, stage


def register_names(launches: DataFrame, output_folder: str) -> DataFrame:
    """Validate the requested app names. Returns each launch's name, URL and error.

    Overwrites the ``names`` table and the ``quarantine`` table of rejected requests.
    """
    validated = with_public_name(launches)
    error = F.col("error")
    tables = {
        "names": validated.filter(error.isNull()).select("run_id", "name", "url"),
        "quarantine": validated.filter(error.isNotNull()).select(
            "run_id", "subdomain", "app_name", "is_sso", "error"
        ),
    }
    written = write_tables(output_folder, tables)
    return written["names"].unionByName(
        written["quarantine"].select("run_id", "error"), allowMissingColumns=True
    )


def resolve_connections(
    launches: DataFrame, warehouses: DataFrame, output_folder: str
) -> DataFrame:
    """Resolve and return the SQL warehouse connection settings for all launches.

    Overwrites the ``settings`` table and the ``quarantine`` table of launches that cannot connect.
    """
    resolved = stage(connection_settings(launches, warehouses), "connections")
    error = F.col("error")
    valid_settings = resolved.filter(error.isNull()).drop("error")
    written = write_tables(
        output_folder,
        {"settings": valid_settings, "quarantine": resolved.filter(error.isNotNull())},
    )
    return written["settings"].unionByName(
        written["quarantine"], allowMissingColumns=True
    )


def rebase_landing_pages(launches: DataFrame, output_folder: str) -> DataFrame:
    """Rewrite each landing page's links to use its base path. Overwrites and returns the ``pages`` table."""
    rebased = html.rebase_links(F.col("index_html"), F.col("base_path"))
    pages = launches.filter(F.col("index_html").isNotNull()).select(
        "run_id", F.inline(F.array(rebased))
    )
    return write_table(pages, output_folder, "pages")


def rebase_page_scripts(
    pages: DataFrame, base_path: str, output_folder: str
) -> DataFrame:
    """Rewrite the paths in each page's scripts to use ``base_path``. Overwrites and returns the ``pages`` table."""
    rebased = rebase_scripts(F.col("html"), F.lit(base_path), is_page=F.lit(True))
    rebased_pages = pages.filter(F.col("html").isNotNull()).select(
        "page_id", F.inline(F.array(rebased))
    )
    with limit_arrow_batch_size(pages.sparkSession):
        return write_table(
            rebased_pages.withColumnRenamed("content", "html"), output_folder, "pages"
        )


def rebase_served_files(files: DataFrame, output_folder: str) -> DataFrame:
    """Rewrite the URLs in each app's files to use its base path. Overwrites and returns the ``files`` table.

    The content type determines a file's ``kind``. JavaScript files have their URLs rewritten. HTML pages have their
    inline scripts rewritten first, then their links. All other files pass through unchanged.
    """
    content_type = F.col("content_type")
    kind = F.col("kind")
    is_page, is_script = (
        content_type.rlike(rf"(?i)\A{pattern}")
        for pattern in ("text/html", "(?:text|application)/javascript")
    )
    code = F.when(kind != "other", F.col("content"))
    page = F.when(kind == "html", F.col("scripts.content"))
    rebased = (
        repartition_if_small(files)
        .withColumn(
            "kind", F.when(is_page, "html").when(is_script, "js").otherwise("other")
        )
        .withColumn(
            "scripts",
            evaluate_once(
                rebase_scripts(code, F.col("base_path"), is_page=kind == "html")
            ),
        )
        .withColumn("links", evaluate_once(html.rebase_links(page, F.col("base_path"))))
        .select(
            "served_id",
            "run_id",
            "path",
            "content_type",
            "kind",
            F.coalesce("links.html", "scripts.content", "content").alias("content"),
            F.col("scripts.n_rewritten").alias("n_script_links"),
            F.coalesce("links.n_rewritten", F.lit(0)).alias("n_html_links"),
        )
    )
    with limit_arrow_batch_size(files.sparkSession):
        return write_table(rebased, output_folder, "files")


def validate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``register_names`` with a new output folder."""
    return register_names(_read_launches(spark, data_dir), new_folder(spark, "names"))


def address_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find public URLs claimed by multiple users, which cause conflicts at relay startup."""
    return find_address_conflicts(_read_launches(spark, data_dir))


def glob_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the warehouse matching each launch's glob pattern, if any."""
    joined = with_warehouse(
        _read_launches(spark, data_dir), read_table(spark, data_dir, "warehouses")
    )
    return joined.select("run_id", *WAREHOUSE_COLUMNS)


def launch_connection_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``resolve_connections`` with a new output folder."""
    warehouses = read_table(spark, data_dir, "warehouses")
    return resolve_connections(
        _read_launches(spark, data_dir), warehouses, new_folder(spark, "connections")
    )


def rebase_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``rebase_landing_pages`` with a new output folder."""
    return rebase_landing_pages(
        _read_launches(spark, data_dir), new_folder(spark, "landing-pages")
    )


def rebase_app_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``rebase_served_files`` with a new output folder."""
    files = read_table(spark, data_dir, "served_files")
    return rebase_served_files(files, new_folder(spark, "app-files")).drop(
        "content_type"
    )


def normalize_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized variants of each launch's workspace URL, and its relay host without scheme or slashes."""
    workspace_url = urls.ensure_scheme(F.col("workspace_url"))
    return _read_launches(spark, data_dir).select(
        "run_id",
        workspace_url.alias("with_scheme"),
        urls.ensure_trailing_slash(workspace_url).alias("with_slash"),
        urls.append_path_segment(workspace_url, "projects").alias("projects_url"),
        urls.strip_scheme_and_slashes(F.col("app_host")).alias("bare_host"),
    )


def url_domains(
    spark: SparkSession, data_dir: str, azure_suffix: str = "bluecloud.example"
) -> DataFrame:
    """Derive the host, parent domain and cloud provider from each launch's workspace URL."""
    workspace_url = F.col("workspace_url")
    return (
        _read_launches(spark, data_dir)
        .select(
            "run_id",
            urls.host(workspace_url).alias("host"),
            urls.extract_parent_domain(workspace_url).alias("parent_domain"),
        )
        .withColumn(
            "cloud",
            urls.label_by_suffix(F.col("host"), {azure_suffix: "azure"}, default="aws"),
        )
    )


def slugify_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive URL-safe default app names from each launch's email and login."""
    return _read_launches(spark, data_dir).select(
        "run_id",
        names.email_slug(F.col("user_email")).alias("email_slug"),
        names.login_slug(F.col("login")).alias("login_slug"),
    )


def _read_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "launches")
