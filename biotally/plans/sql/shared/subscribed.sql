(SELECT * FROM {{documents}} WHERE topic IN {{feeds}})
