-- uses: ancestry_unpivot
SELECT ancestry, bin, if(w = 0, top, (bin - 0.5::DOUBLE) * w) AS lo, if(w = 0, top, (bin + 0.5::DOUBLE) * w) AS hi,
       count(*) AS n
FROM (SELECT *, if(w = 0, 0, ceil(prop / w - 0.5))::BIGINT AS bin
      FROM (SELECT *, max(prop) OVER () AS top, (top - min(prop) OVER ()) / 99 AS w
            FROM ancestry_unpivot WHERE isfinite(prop) AND prop > 0))
GROUP BY ancestry, bin, w, top
