-- uses: correlations
SELECT x, y, r, across.place AS x_pos, 13 - down.place AS y_pos,
    floor((round(r, 12) + 1) / 2 * 255)::INTEGER AS color_index,
    (abs(r) * 0.99 + 0.01) * 500 AS marker_size
FROM correlations JOIN measures AS across ON across.feature = x JOIN measures AS down ON down.feature = y
