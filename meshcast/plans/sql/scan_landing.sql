-- uses: _scan
SELECT * FROM scan
