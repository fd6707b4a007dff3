WITH urls AS (
    SELECT page_id,
        translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), url_rules (rule_host, rule_path, rule_verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), matched AS (
    SELECT *, nullif(regexp_extract(regexp_replace(regexp_replace(host, '(?s).*@', ''), '\.*(:[0-9]*)?$', ''),
        '(?:^|\.)((ads-track|adult-x|casino-win|cheap-pills|free-bets|spam-farm)\.example\.(com|net|org))$', 1), '') AS blocked_site
    FROM urls LEFT JOIN url_rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
)
SELECT page_id, host, path, rule_host || rule_path AS rule,
    coalesce(rule_verdict, if(blocked_site IS NULL, 'allow', 'block')) AS verdict, blocked_site
FROM matched
