SELECT * EXCLUDE (msg_value, verdict) FROM ${checked_messages} WHERE verdict = 'good'
