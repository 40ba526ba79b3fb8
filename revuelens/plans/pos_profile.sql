WITH lex AS (SELECT map(list(word), list(pos)) AS m FROM word_lexicon),
t AS (
  SELECT review_id, regexp_extract_all(coalesce(text, ''), '[\p{L}\p{M}\p{Nd}]+|[^\p{L}\p{M}\p{Nd}@WS@]') AS toks FROM kept_reviews
), g AS (
  SELECT review_id, list_transform(toks, lambda x: coalesce(lex.m[lower(x)],
      CASE WHEN regexp_full_match(x, '\p{Nd}+') THEN 'NUM' WHEN regexp_full_match(x, '\p{P}') THEN 'PUNCT'
           WHEN regexp_full_match(x, '\p{S}') THEN 'SYM' ELSE 'X' END)) AS tags
  FROM t, lex
)
SELECT review_id,
  CAST(len(list_filter(tags, lambda x: x = 'ADJ')) AS INTEGER) AS pos_adj_cnt,
  floor((len(list_filter(tags, lambda x: x = 'ADJ')) * 200000 + greatest(len(tags), 1))::DOUBLE / (greatest(len(tags), 1) * 2)) / 100000.0 AS pos_adj_pct,
  CAST(len(list_filter(tags, lambda x: x = 'ADP')) AS INTEGER) AS pos_adp_cnt,
  floor((len(list_filter(tags, lambda x: x = 'ADP')) * 200000 + greatest(len(tags), 1))::DOUBLE / (greatest(len(tags), 1) * 2)) / 100000.0 AS pos_adp_pct,
  CAST(len(list_filter(tags, lambda x: x = 'ADV')) AS INTEGER) AS pos_adv_cnt,
  floor((len(list_filter(tags, lambda x: x = 'ADV')) * 200000 + greatest(len(tags), 1))::DOUBLE / (greatest(len(tags), 1) * 2)) / 100000.0 AS pos_adv_pct,
  CAST(len(list_filter(tags, lambda x: x = 'AUX')) AS INTEGER) AS pos_aux_cnt,
  floor((len(list_filter(tags, lambda x: x = 'AUX')) * 200000 + greatest(len(tags), 1))::DOUBLE / (greatest(len(tags), 1) * 2)) / 100000.0 AS pos_aux_pct,
  CAST(len(list_filter(tags, lambda x: x = 'CONJ')) AS INTEGER) AS pos_conj_cnt,
  floor((len(list_filter(tags, lambda x: x = 'CONJ')) * 200000 + greatest(len(tags), 1))::DOUBLE / (greatest(len(tags), 1) * 2)) / 100000.0 AS pos_conj_pct,
  CAST(len(list_filter(tags, lambda x: x = 'DET')) AS INTEGER) AS pos_det_cnt,
  floor((len(list_filter(tags, lambda x: x = 'DET')) * 200000 + greatest(len(tags), 1))::DOUBLE / (greatest(len(tags), 1) * 2)) / 100000.0 AS pos_det_pct,
  CAST(len(list_filter(tags, lambda x: x = 'INTJ')) AS INTEGER) AS pos_intj_cnt,
  floor((len(list_filter(tags, lambda x: x = 'INTJ')) * 200000 + greatest(len(tags), 1))::DOUBLE / (greatest(len(tags), 1) * 2)) / 100000.0 AS pos_intj_pct,
  CAST(len(list_filter(tags, lambda x: x = 'NOUN')) AS INTEGER) AS pos_noun_cnt,
  floor((len(list_filter(tags, lambda x: x = 'NOUN')) * 200000 + greatest(len(tags), 1))::DOUBLE / (greatest(len(tags), 1) * 2)) / 100000.0 AS pos_noun_pct,
  CAST(len(list_filter(tags, lambda x: x = 'NUM')) AS INTEGER) AS pos_num_cnt,
  floor((len(list_filter(tags, lambda x: x = 'NUM')) * 200000 + greatest(len(tags), 1))::DOUBLE / (greatest(len(tags), 1) * 2)) / 100000.0 AS pos_num_pct,
  CAST(len(list_filter(tags, lambda x: x = 'PART')) AS INTEGER) AS pos_part_cnt,
  floor((len(list_filter(tags, lambda x: x = 'PART')) * 200000 + greatest(len(tags), 1))::DOUBLE / (greatest(len(tags), 1) * 2)) / 100000.0 AS pos_part_pct,
  CAST(len(list_filter(tags, lambda x: x = 'PRON')) AS INTEGER) AS pos_pron_cnt,
  floor((len(list_filter(tags, lambda x: x = 'PRON')) * 200000 + greatest(len(tags), 1))::DOUBLE / (greatest(len(tags), 1) * 2)) / 100000.0 AS pos_pron_pct,
  CAST(len(list_filter(tags, lambda x: x = 'PROPN')) AS INTEGER) AS pos_propn_cnt,
  floor((len(list_filter(tags, lambda x: x = 'PROPN')) * 200000 + greatest(len(tags), 1))::DOUBLE / (greatest(len(tags), 1) * 2)) / 100000.0 AS pos_propn_pct,
  CAST(len(list_filter(tags, lambda x: x = 'PUNCT')) AS INTEGER) AS pos_punct_cnt,
  floor((len(list_filter(tags, lambda x: x = 'PUNCT')) * 200000 + greatest(len(tags), 1))::DOUBLE / (greatest(len(tags), 1) * 2)) / 100000.0 AS pos_punct_pct,
  CAST(len(list_filter(tags, lambda x: x = 'SCONJ')) AS INTEGER) AS pos_sconj_cnt,
  floor((len(list_filter(tags, lambda x: x = 'SCONJ')) * 200000 + greatest(len(tags), 1))::DOUBLE / (greatest(len(tags), 1) * 2)) / 100000.0 AS pos_sconj_pct,
  CAST(len(list_filter(tags, lambda x: x = 'SYM')) AS INTEGER) AS pos_sym_cnt,
  floor((len(list_filter(tags, lambda x: x = 'SYM')) * 200000 + greatest(len(tags), 1))::DOUBLE / (greatest(len(tags), 1) * 2)) / 100000.0 AS pos_sym_pct,
  CAST(len(list_filter(tags, lambda x: x = 'VERB')) AS INTEGER) AS pos_verb_cnt,
  floor((len(list_filter(tags, lambda x: x = 'VERB')) * 200000 + greatest(len(tags), 1))::DOUBLE / (greatest(len(tags), 1) * 2)) / 100000.0 AS pos_verb_pct,
  CAST(len(list_filter(tags, lambda x: x = 'X')) AS INTEGER) AS pos_x_cnt,
  floor((len(list_filter(tags, lambda x: x = 'X')) * 200000 + greatest(len(tags), 1))::DOUBLE / (greatest(len(tags), 1) * 2)) / 100000.0 AS pos_x_pct
FROM g
