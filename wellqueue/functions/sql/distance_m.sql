-- Whole metres between a.place and b.place, each a [latitude, longitude] list.
round(2 * 6371000 * asin(least(1, sqrt(abs(
    sin(radians(b.place[1] - a.place[1]) / 2) ** 2
    + cos(radians(a.place[1])) * cos(radians(b.place[1])) * sin(radians(b.place[2] - a.place[2]) / 2) ** 2
)))))::BIGINT
