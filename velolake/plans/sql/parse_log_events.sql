-- uses: searchable_events
SELECT * FROM searchable_events
