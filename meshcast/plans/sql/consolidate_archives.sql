-- uses: _lake
SELECT * FROM lake
