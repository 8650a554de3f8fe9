-- uses: metadata_documents
SELECT * FROM metadata_documents
SEMI JOIN (
    SELECT refresh_id,
        list_filter(from_json(body -> '$.data.en.feeds', '[{"name": "text", "url": "text"}]'),
            lambda feed: feed.name = 'vehicle_types')[1].url AS url
    FROM metadata_documents WHERE source = 'gbfs-index') USING (refresh_id, url)
WHERE source = 'gbfs-feed'
