SELECT decode(key) AS key, decode(value) AS value, timezone('UTC', "timestamp") AS "timestamp" FROM rating_messages
