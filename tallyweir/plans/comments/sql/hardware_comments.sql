FROM forum_comments WHERE topic = 'Hardware'
