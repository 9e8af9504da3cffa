"""DuckDB reference queries for the ``launches`` reports."""

APP_NAME_CTES = r"""
asked AS (
    SELECT *, coalesce(nullif(subdomain, ''), nullif(app_name, ''), 'run-' || run_id) AS requested,
           replace(regexp_replace(app_host, '^(?i)https?://', ''), '/', '') AS bare_host
    FROM launches
), named AS (
    SELECT *, CASE
               WHEN NOT regexp_full_match(requested, '[\p{L}\p{N}_-]*') THEN 'bad_characters'
               WHEN requested LIKE 'private-%' THEN if(is_sso, 'already_private', 'needs_private_mode')
           END AS error,
           if(error IS NULL, if(is_sso, 'private-', '') || requested, NULL) AS name,
           if(is_secret, NULL, 'https://' || name || '.' || bare_host) AS url
    FROM asked
)"""

VALIDATED_NAMES = f"WITH {APP_NAME_CTES} SELECT run_id, name, url, error FROM named"

ADDRESS_CONFLICTS = f"""
WITH {APP_NAME_CTES}
SELECT lower(url) AS address, count(DISTINCT lower(user_email)) AS n_users, count(*) AS n_launches,
       first(run_id ORDER BY started_at, run_id) AS first_run_id, max(started_at) AS last_started_at
FROM named WHERE url IS NOT NULL
GROUP BY address HAVING n_users >= 2
"""

NORMALIZED_URLS = f"""
WITH {APP_NAME_CTES}
SELECT run_id,
       if(regexp_matches(workspace_url, '^(?i)https?://'), '', 'https://') || nullif(workspace_url, '') AS with_scheme,
       rtrim(with_scheme, '/') || '/' AS with_slash, with_slash || 'projects/' AS projects_url, bare_host
FROM asked
"""

WORKSPACE_DOMAINS = """
WITH parts AS (
    SELECT run_id, regexp_matches(workspace_url, '^[A-Za-z]+://') AS has_scheme,
           regexp_extract(workspace_url, if(has_scheme, '://([^/?#]*)', '^([^?#]*)'), 1) AS authority,
           string_split(authority, '.') AS labels
    FROM launches
)
SELECT run_id,
       if(has_scheme, nullif(lower(split_part(string_split(authority, '@')[-1], ':', 1)), ''), NULL) AS host,
       if(len(labels) > 2, array_to_string(labels[2:], '.'), authority) AS parent_domain,
       CASE WHEN host LIKE '%bluecloud.example' THEN 'azure' WHEN host IS NOT NULL THEN 'aws' END AS cloud
FROM parts
"""

USER_SLUGS = r"""
SELECT run_id,
       regexp_replace(replace(string_split(user_email, '@')[1], '.', '-'), '[^\p{L}\p{N}-]', '', 'g') AS email_slug,
       regexp_replace(replace(lower(login), '.', '-'), '[^\p{L}\p{N}-]', '', 'g') AS login_slug
FROM launches
"""
