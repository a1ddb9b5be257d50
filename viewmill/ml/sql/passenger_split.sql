SELECT passenger_id, survived,
       if(md5('42:' || passenger_id)[:8] <= '33333333', 'test', 'train') AS split
FROM passengers
WHERE survived IN (0, 1)
