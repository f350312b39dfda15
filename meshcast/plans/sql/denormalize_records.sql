-- uses: _records
SELECT * FROM records
