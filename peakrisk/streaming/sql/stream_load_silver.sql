-- uses: load_silver
SELECT * FROM load_silver
