-- uses: registered_types
SELECT * FROM registered_types
