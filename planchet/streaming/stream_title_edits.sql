SELECT api_id, c.title AS old_title, last(e.title ORDER BY edit_id) AS title, max(edit_id) AS last_edit_id,
       count(DISTINCT edit_id) AS edit_count
FROM coins c JOIN coin_edits e USING (api_id)
WHERE op = 'retitle'
GROUP BY c.id, api_id, c.title
