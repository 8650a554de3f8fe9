-- uses: metadata_documents
SELECT fetch_id, domain, source, url, fetched_at, json_array_length(body, '$.features')::int AS features, CASE
    WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
    WHEN features IS NULL THEN 'no_features' END AS skip_reason
FROM metadata_documents WHERE source IN ('zone-service', 'flexzone')
