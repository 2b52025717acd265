-- Priced obligations with their life in 31sts of a month.
SELECT *, end_date + 1 AS stop_date,
    31 * date_diff('month', start_date, stop_date) + if(
        day(start_date + 1) = 1 AND day(stop_date + 1) = 1, 0, day(stop_date) - day(start_date)
    ) AS life_in_31sts
FROM {{priced_obligations}}
