-- uses: _records
SELECT * FROM firsts
