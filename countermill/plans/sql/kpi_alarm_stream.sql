SELECT * FROM ${alarms}
