"""The labelled table that the personal-data tagger is trained on by default.

All persons, addresses and numbers are made up. Marked stretches are personal data of that kind; the
rest of each line is not.
"""

EXAMPLES = """
write to <email>anna.k@mail.example.com</email> before friday
my address is <email>bob_7@example.org</email>, his is <email>c-9@web.example.net</email>.
contact <email>info@localhost</email> or <email>Team.Lead@intranet</email> today
mail: <email>x.55@mail4.example.com</email> tel <phone>+1 (377) 555-0271</phone>
call <phone>(017) 555-7713</phone> after nine
call <phone>017-555-7713</phone> or <phone>017 555 7713</phone> now
phone <phone>+49 30 5550 1234</phone> in berlin
phone <phone>+1 (487) 555-7209</phone> and ask for 3 tickets
tel. <phone>555-010-9988</phone>, room 12
fax <phone>(030) 555-1234</phone> fax
reach me at <phone>+44-20-5550-7788</phone> please
the host <ip>10.20.30.40</ip> answered 3 times
from <ip>192.0.2.17:8080</ip> to <ip>198.51.100.200:443</ip>
ping <ip>203.0.113.9</ip>, then wait 10 seconds
server <ip>97.51.17.173</ip> card <card>9807 9157 6280 4490</card>
card <card>4736 9625 7309 9581</card> was declined
paid with <card>4736962573099581</card> on monday
the card <card>5550-1111-2222-3333</card> expires 12/27
number <card>2390409500648960</card> and <card>7536784127813050</card> were stolen
pay by <card>3700 000000 00002</card> today
on 2024-01-31 at 10:45 there were 3 people
in 1999 and 2004 it cost 12.50 or 1,299.00
version 1.2.3 came after 1.2 and 0.9.11
see pages 12-15 and section 4.2 for 100 examples
chapter 3 has 250 lines, 17% of them empty
the 1st and the 2nd of 10 runs took 35 ms
between 10 and 20 km, 5 to 7 days, 1000 times
order 20391 has 4 items at 19.99 each
copyright 2019-2023 all rights reserved
isbn 978-3-16-148410-0 costs 25 euros
id a1b2c3d4e5f6 and key 9f8e7d6c5b4a39281706 are new
token sk_1a2b3c4d5e6f7a8b9c0d and hash 0x1f2e3d
commit abe29cfcdae4f03e1e339fcaa4c5bb6c83baff71 fixes 2 bugs
at 03:57:09Z on 2024-01-31T03:57:09Z
follow @anna99 and @bob for 20 more
the score was 3:2 after 90 minutes, 4-4-2 as usual
http://example.com/fr/825?page=2&ref=x has 12 links
temperatures of -5 to 12.5 degrees on 24.12.2023
room 101, floor 3, building 7b
1 2 3 4 5 6 7 8 9 10
table | 12 | 15 | 17.5 | 3000 |
write to <email>carla (at) mail (dot) example</email> for the rest
write me: <email>dan [at] example [dot] org</email> thanks
ask <email>eva.l (at) web (dot) example (dot) com</email> about it
my mail is <email>finn at example dot net</email> now
mail <email>gus@example dot com</email> or come by
mail <email>rita at web dot example</email> for help
the address is <email>uwe at mail dot example dot net</email> again
or <email>lena at post dot example</email> if she is in
contact <email>info [at] shop [dot] example</email> with questions
reach <email>h_5 (at) mail dot example</email> soon
call <phone>٠١٧ ٥٥٥ ٧٧١٣</phone> after nine
phone <phone>०३० ५५५१ २३४५</phone> today
tel <phone>٠٣٠٥٥٥١٢٣٤</phone> please
we met (at) noon and left by the door
he looked at the red dot on the wall for a while
every dot on the map is a town with a name
the dot product of both lines is zero
connect the dots [at] the end of the page
the year ٢٠٢٤ was warm and dry
the price rose to ٣٥ last week
she is 7 and he is 12 years old
they came at 8 and left at 11 with 3 bags
"""
