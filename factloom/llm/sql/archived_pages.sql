WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), digests AS (
    SELECT
        page_id,
        strlen(payload) AS payload_bytes,
        CAST(CAST(unhex(sha1(payload)) AS BIT) AS VARCHAR) AS bits,
        min(page_id) OVER (PARTITION BY payload) AS first_id
    FROM payloads
)
SELECT
    page_id,
    payload_bytes,
    array_to_string(
        [
            substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', CAST('0b' || substr(bits, start, 5) AS INTEGER) + 1, 1)
            FOR start IN range(1, 160, 5)
        ],
        ''
    ) AS payload_digest,
    CASE WHEN page_id = first_id THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM digests
