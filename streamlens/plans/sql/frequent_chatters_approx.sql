SELECT sender_sid, count(*) AS approx_messages FROM chat_messages
GROUP BY sender_sid HAVING count(*) * 200 >= (SELECT count(*) FROM chat_messages)
