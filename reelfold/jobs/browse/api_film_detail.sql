SELECT request_id, card.* FROM search_requests JOIN {{film_cards}} card ON id = lower(target_id)
WHERE endpoint = 'api_detail'
