-- The time that the row's ne_datetime gives, if it is exactly yyyy-MM-dd HH:mm:ss.
CASE WHEN strftime(try_strptime(ne_datetime, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = ne_datetime
        AND length(ne_datetime) = 19 AND ne_datetime >= '0001'
    THEN try_strptime(ne_datetime, '%Y-%m-%d %H:%M:%S') END
