SELECT runway FROM runway
