"""DuckDB SQL equivalents of selected queries in ``hullmark.llm.queries``. Input tables must have unique ids."""

_WHITESPACE_CLASS = r"\x20\x09-\x0D"

EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
       sha256(normal) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[{_WHITESPACE_CLASS}]+', ' ', 'g') AS normal FROM documents)
WINDOW same AS (PARTITION BY normal)"""

ARCHIVED_PAGES = r"""WITH
payloads AS (
    SELECT page_id, coalesce(nullif(url, ''), 'about:blank') AS target, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
linked AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER same, page_id) END AS refers_to
    FROM payloads WINDOW same AS (PARTITION BY payload_digest))
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
       replace(replace(replace(replace(target, ' ', '%20'), chr(9), '%09'), chr(13), '%0D'), chr(10), '%0A') AS url,
       regexp_replace(sha256(payload_digest || ':' || page_id), '^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*',
                      '<urn:uuid:\1-\2-8\3-8\4-\5>') AS record_id,
       true AS is_intact
FROM linked"""

QUALITY_VERDICTS = f"""WITH
texts AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS body, regexp_extract_all(body, '[^{_WHITESPACE_CLASS}]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^{_WHITESPACE_CLASS}]')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, pos, list(word) OVER (PARTITION BY doc_id ORDER BY pos ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS w
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM texts)),
repeated AS (SELECT doc_id, pos FROM windows WHERE pos >= 5 QUALIFY count(*) OVER (PARTITION BY doc_id, w) > 1),
covered AS (SELECT doc_id, count(DISTINCT pos - back) AS n FROM repeated, range(5) AS steps(back) GROUP BY doc_id),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[{_WHITESPACE_CLASS}]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words, len(lines) AS n_lines, host
    FROM texts LEFT JOIN covered USING (doc_id)),
judged AS (
    SELECT *, concat_ws(',', CASE WHEN n_words < 10 THEN 'too_short' END,
        CASE WHEN 100 * n_repeat_words > 20 * n_words THEN 'repetitive' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'symbols' END,
        CASE WHEN 2 * n_dup_lines > n_lines THEN 'duplicate_lines' END,
        CASE WHEN word_chars NOT BETWEEN 2 * n_words AND 20 * n_words THEN 'word_length' END) AS failed_rules
    FROM measured),
hosts AS (
    SELECT host, count(*) AS host_docs, count(*) FILTER (WHERE failed_rules <> '') AS host_failures
    FROM judged GROUP BY host),
prior AS (
    SELECT avg(host_failures / host_docs) AS mean, avg(1 / host_docs) AS noise,
           (var_samp(host_failures / host_docs) / (mean * (1 - mean)) - noise) / (1 - noise) AS correlation,
           CASE WHEN count(*) > 1 AND mean > 0 AND mean < 1 AND noise < 1
                THEN greatest(1 / greatest(correlation, 1 / 1001) - 1, 2) ELSE 2 END AS strength
    FROM hosts),
rates AS (SELECT hosts.*, (host_failures + mean * strength) / (host_docs + strength) AS host_rate FROM hosts, prior)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       failed_rules = '' AND host_rate <= 0.5 AS kept, n_lines, failed_rules, rates.*, host_rate > 0.5 AS host_rejected
FROM judged JOIN rates ON judged.host IS NOT DISTINCT FROM rates.host"""
