-- uses: heavy_viewers
SELECT * FROM heavy_viewers
