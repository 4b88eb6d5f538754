-- uses: combine_files
SELECT * FROM combine_files WHERE position < 5
