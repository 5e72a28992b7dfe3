-- uses: own_chat
WITH RECURSIVE lists (page_id, n, ids, receipts) AS (
    SELECT page_id, n, [message_id], [receipt_id] FROM own_chat WHERE n = 1
    UNION ALL
    SELECT m.page_id, m.n,
           if(list_contains(ids, message_id), ids, list_append(ids, message_id)[-20:]),
           if(list_contains(ids, message_id), receipts, list_append(receipts, receipt_id)[-20:])
    FROM lists l JOIN own_chat m ON m.page_id = l.page_id AND m.n = l.n + 1
), entries AS (
    SELECT generate_subscripts(receipts, 1)::INT AS tail_position, unnest(receipts) AS receipt_id
    FROM (SELECT arg_max(receipts, n) AS receipts FROM lists GROUP BY page_id)
)
SELECT page_id, tail_position, receipt_id, message_id, sender, message_text
FROM entries JOIN own_chat USING (receipt_id)
