-- uses: chat_history
SELECT history_position, id, stream_id, sender, message_text, epoch_sec
FROM chat_history WHERE stream_id = 'main_stage'
