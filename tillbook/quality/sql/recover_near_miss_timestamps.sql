WITH records AS (SELECT * FROM raw_transactions), near_misses AS (
    SELECT *, regexp_extract(
        trim(event_ts, ' '),
        '^(\d{4}-\d\d-\d\d)[T ]((?:[01]\d|2[0-3]):\d\d:\d\d)(?:\.\d{1,9})?'
            || '(?:Z|([+-])(\d\d):([0-5]\d))?\z',
        ['day', 'clock', 'sign', 'hours', 'minutes']
    ) AS part
    FROM ($judged_records)
    WHERE faults = ['bad_timestamp']
), shifted AS (
    SELECT *, coalesce(try_cast(part.hours AS INT) * 60 + try_cast(part.minutes AS INT), 0) AS shift
    FROM near_misses
), timed AS (
    SELECT * EXCLUDE (_corrupt_record, received_at, faults, part, shift) REPLACE (
        try_strptime(part.day || part.clock, '%Y-%m-%d%H:%M:%S')
            - to_minutes(if(part.sign = '-', -shift, shift)) AS event_time
    )
    FROM shifted
    WHERE shift <= 18 * 60
)
SELECT * FROM ($priced_records) WHERE event_time IS NOT NULL
