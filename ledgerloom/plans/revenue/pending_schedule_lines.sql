SELECT * FROM {{active_schedule_lines}} WHERE status = 'P' AND book = 'ASC606_ME'
