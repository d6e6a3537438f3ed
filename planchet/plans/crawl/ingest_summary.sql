WITH ${responses},
${landed},
${documents}
SELECT (SELECT count(DISTINCT api_id) FROM listed) AS ids_discovered,
       (SELECT count(DISTINCT api_id) FROM landed) AS ids_saved,
       (SELECT count(DISTINCT api_id) FROM listed ANTI JOIN landed USING (api_id)) AS ids_pending,
       (SELECT count(*) FROM judged) AS files_found,
       (SELECT count(*) FROM loadable) AS documents_loadable,
       (SELECT count(DISTINCT api_id) FROM loadable) AS coins_loadable
