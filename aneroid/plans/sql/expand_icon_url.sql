SELECT seq, pos,
    if(pos = 0, 'https://openweathermap.org/img/wn/' || weather_icon || '@2x.png', weather_icon) AS icon
FROM api_responses JOIN conditions USING (seq)
WHERE kind = 'response'
