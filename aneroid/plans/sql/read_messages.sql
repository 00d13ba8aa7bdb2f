SELECT * EXCLUDE (value), md5(value) AS value_md5 FROM topic_messages
