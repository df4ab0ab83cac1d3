SELECT CAST(len(kept) AS INTEGER) AS rooms, count(*) AS responses FROM room_kept GROUP BY 1
