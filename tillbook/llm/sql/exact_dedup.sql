SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = keep_id AS kept, sha256(lowered) AS text_sha256
FROM (
    SELECT doc_id, 'abcdefghijklmnopqrstuvwxyz' AS letters,
        translate(coalesce(text, ''), upper(letters), letters) AS lowered
    FROM documents
)
WINDOW same AS (PARTITION BY lowered)
