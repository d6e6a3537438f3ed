WITH ${loader}
SELECT coalesce(stored_id, greatest(0, (SELECT max(id) FROM mints), (SELECT max(mint_id) FROM coin_mints))
                           + mint_no - (SELECT count(*) FROM mints)) AS id,
       stored_id, api_mint_id, name
FROM merged_mint
